"""Language, quality and toxicity models: accuracy on held-out documents and defined results for odd rows."""

from __future__ import annotations

import random

import pytest

from clicktrail.llm.language import identify_languages
from clicktrail.llm.quality import quality_scores
from clicktrail.llm.toxicity import toxicity_scores

# Invented vocabularies; none of this is real text.
WORDS = {
    "aa": ["the", "house", "with", "wooden", "stairs", "was", "sold", "again", "through", "which"],
    "bb": ["ñandú", "está", "quieto", "porque", "llueve", "mucho", "señal", "donde", "hacia", "ellos"],
}


def _text(rng, words, n=40):
    return " ".join(rng.choices(words, k=n))


def _labels(spark, labels):
    return spark.createDataFrame(list(labels.items()), "doc_id bigint, label " + ("string" if isinstance(next(iter(labels.values())), str) else "int"))


def test_language_of_held_out_documents(spark, documents):
    rng = random.Random(1)
    truth = {i: ("aa", "bb")[i % 2] for i in range(120)}
    texts = [_text(rng, WORDS[truth[i]]) for i in truth] + [None, "", "123 456 !", "ñ", "the " * 100_000]
    known = {i: lang for i, lang in truth.items() if i < 80}
    rows = {r["doc_id"]: r for r in identify_languages(documents(texts), _labels(spark, known)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i]["lang_pred"] == lang for i, lang in truth.items())
    for i in (120, 121, 122):
        assert (rows[i]["lang_pred"], rows[i]["score"], rows[i]["rejected"]) == ("und", 0.0, True)
    assert rows[123]["lang_pred"] in WORDS and rows[124]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in rows.values())


@pytest.mark.parametrize("scorer,sign", [(toxicity_scores, 1), (quality_scores, -1)])
def test_marked_documents_stand_out(spark, documents, scorer, sign):
    rng = random.Random(2)
    marked = {i: i % 3 == 0 for i in range(240)}
    # Marked texts hold made-up bad words throughout.
    texts = [_text(rng, WORDS["aa"] + (["grumfling", "snorkbat", "blorgish"] * 2 if marked[i] else [])) for i in marked]
    texts += [None, "", "a", "the " * 100_000]
    known = {i: int(m if sign > 0 else not m) for i, m in marked.items() if i < 160}
    scores = dict(scorer(documents(texts), _labels(spark, known)).collect())
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = [((scores[i] >= 0.5) == (m if sign > 0 else not m)) for i, m in marked.items() if i >= 160]
    assert sum(held) >= 0.95 * len(held)
    assert scores[240] == scores[241]


@pytest.mark.parametrize("scorer", [toxicity_scores, quality_scores, identify_languages])
def test_no_rows_and_no_labels(spark, documents, scorer):
    none = spark.createDataFrame([], "doc_id bigint, label int")
    assert scorer(documents([]), none).collect() == []
    assert len(scorer(documents(["text", None]), none).collect()) == 2
