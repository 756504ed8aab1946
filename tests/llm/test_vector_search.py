"""Exact top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

from clicktrail.llm import vector_search


@pytest.mark.parametrize("block", [4096, 7])
def test_results_match_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = random.Random(8)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.26, 0.9]) for _ in range(5)], "x") for i in range(150)]
    rows += [(200 + i, [0.5] * 5, "same") for i in range(30)]
    rows += [(300, None, ""), (301, [0.1, None, 1.0, 1.0, 1.0], ""), (302, [math.nan] * 5, ""), (303, [math.inf] * 5, "")]
    rows += [(304, [], ""), (305, [2.0], ""), (306, [1e30] * 5, "")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank string").repartition(4)
    got = sorted(map(tuple, vector_search.top_k(table.where("vec_id % 20 = 0"), table, k=6).collect()))

    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    limit = 2**63 - 1024
    score = lambda a, b: max(-limit, min(limit, sum(x * y for x, y in zip(a, b))))
    want = []
    for query in (i for i in whole if i % 20 == 0):
        found = sorted((-score(whole[query], v), i) for i, v in whole.items() if i != query)[:6]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(found, 1)]
    assert got == sorted(want)


def test_few_or_no_vectors(spark):
    kind = "vec_id bigint, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], kind)
    assert [tuple(r) for r in vector_search.top_k(two, two).orderBy("query_id").collect()] == [(0, 1, 1, -4096), (1, 1, 0, -4096)]
    far = spark.createDataFrame([(0, [4.2e7]), (1, [-4.2e7])], "vec_id bigint, embedding array<double>")
    assert {r.score for r in vector_search.top_k(far, far).collect()} == {-((64 * 42_000_000) ** 2)}
    none = spark.createDataFrame([], kind)
    assert vector_search.top_k(none, none).collect() == []
    assert vector_search.top_k(none, two).collect() == []
