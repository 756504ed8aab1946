"""Exact deduplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from clicktrail.llm.exact_dedup import ContentTable, exact_duplicates

TEXTS = ["a", "b", None, "", "a", "a ", "A", "é", "é", "x" * 50_000, "x" * 50_000, "x" * 50_001, "b", "a"] + ["hot"] * 40


@pytest.mark.parametrize("bucket_bytes", [4 << 20, 50])
def test_groups_match_plain_python(documents, bucket_bytes):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = exact_duplicates(documents(TEXTS), bucket_bytes).collect()
    assert len(got) == len(TEXTS)
    assert set(map(tuple, got)) == want


def test_empty_table_gives_an_empty_result(documents):
    assert exact_duplicates(documents([])).collect() == []


def test_table_compares_contents_when_hashes_are_equal():
    table = ContentTable()
    numbers = [table.add(b"%d" % (n % 700), 5) for n in range(1400)]
    assert numbers == [n % 700 for n in range(1400)]
