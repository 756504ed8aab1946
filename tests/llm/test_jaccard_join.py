"""The Jaccard join against comparing all pairs, with regions small enough to be split and dealt out."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from clicktrail.llm import jaccard_join
from clicktrail.llm.components import components
from clicktrail.llm.tables import written


def _components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()  # only A to Z have lower case in bytes
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("size,percent", [(5, 80), (1, 50), (4, 85)])
@pytest.mark.parametrize("leaf,chunk", [(48, 2000), (4, 6)])
def test_components_match_comparing_all_pairs(documents, monkeypatch, size, percent, leaf, chunk):
    monkeypatch.setattr(jaccard_join, "LEAF", leaf)
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    rng = random.Random(size)
    words = [f"w{n}" for n in range(300)]
    line = " ".join(words[:12])
    bases = [rng.choices(words, k=rng.randint(3, 90)) for _ in range(12)]
    texts = []
    for _ in range(110):
        own = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):  # near copies that drift apart
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own) + (" " + line if rng.random() < 0.3 else ""))
    texts += [texts[0].upper(), None, "", " \n", "one", "ONE", "É one", "é one"]
    got = jaccard_join.near_duplicates(documents(texts), size, percent).collect()
    assert len(got) == len(texts)
    assert set(map(tuple, got)) == _components(texts, size, percent)


def test_empty_table(documents):
    assert jaccard_join.near_duplicates(documents([])).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), *((1000, n) for n in range(1001, 1100)), (7, 7)]
    roots = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert roots == {n: 0 for n in range(1, 200)} | {n: 1000 for n in range(1001, 1100)}


def test_sets_leave_regions_that_hold_few_of_their_shingles(documents):
    """Texts that share only a common passage must not stay together in its regions, also at the default threshold."""
    rng = random.Random(3)
    passage = " ".join(f"common{n}" for n in range(30))
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(300)) + " " + passage for _ in range(200)]
    docs = documents(texts).select("doc_id", "text")
    sets = written(jaccard_join._listed_sets(docs, jaccard_join.SHINGLE, jaccard_join.PERCENT), "test-sets")
    assert jaccard_join._regions(sets, jaccard_join.PERCENT).count() < 20
