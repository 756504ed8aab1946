from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, with ids from 0, a column that clashes with results and an unused null column."""

    def make(texts, ids=None):
        rows = [(i, t, "x", None) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, score string, length int").repartition(3)

    return make
