"""The pipeline over the smallest tables: every stage keeps the table's columns and does its part."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

import corpus_pipeline
from clicktrail.llm.tables import load, written, written_alone
from clicktrail.sources.storage import path_exists


def test_stages_in_turn(spark, sf0001):
    docs = load(spark, sf0001, "documents")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        rows = docs.collect()
        assert docs.columns == columns and len({r["doc_id"] for r in rows}) == len(rows)
        docs = spark.createDataFrame(rows, docs.schema)
        counts.append(len(rows))
    toxic, exact, near, passages = (a - b for a, b in zip(counts, counts[1:]))
    assert toxic < 0.2 * counts[0] and exact > 0 and near > 0 and passages == 0


def test_a_repeated_row_keeps_its_text_once(spark, sf0001):
    docs = load(spark, sf0001, "documents")
    text = " ".join(f"word{n}" for n in range(200))  # made up, long enough to be cut as a repeated passage
    row = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(text), "n_chars": F.lit(len(text)).cast("long")})
    rows = row.collect() * 3
    docs = spark.createDataFrame(rows + docs.where("doc_id >= 0").limit(20).collect(), docs.schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), "test-" + name.replace(" ", "-"))
        found = [r["text"] for r in docs.where("doc_id = -1").collect()]
        assert found == [text] * (3 if name == "toxicity" else 1), name
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf0001).where("doc_id = -1").collect()
    assert [r["piece"] for r in pieces] == list(range(len(pieces))) and pieces


def test_short_passages_of_many_words_stay_in_one_document(spark, sf0001):
    passage = " ".join(f"w{n}" for n in range(60))  # made up, under 400 bytes
    texts = [f"first  page\n\n{passage}\nends here ", f"second\tsheet\n\n{passage}\nstops  there", "a page \n of its own"]
    row = load(spark, sf0001, "documents").limit(1)
    docs = spark.createDataFrame([r for n, t in enumerate(texts) for r in row.withColumns({"doc_id": F.lit(n).cast("long"), "text": F.lit(t)}).collect()], row.schema)
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf0001).collect()}
    assert found == {0: texts[0], 1: "second\tsheet\n\nstops  there", 2: texts[2]}


def test_only_the_result_of_several_writes_is_left(spark):
    steps = []

    def make():
        steps.append(written(spark.range(5), "test-step"))
        return steps[0].where("id > 2")

    assert {r.id for r in written_alone(make, "test-result").collect()} == {3, 4}
    assert not any(path_exists(spark, path) for path in steps[0].inputFiles())


def test_stages_leave_no_texts_behind(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("clicktrail.llm.tables.new_state_folder", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    docs = load(spark, sf0001, "documents")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        stage(spark, docs, sf0001)
    left = {path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir()}
    assert left == {"pipeline-exact-copies", "pipeline-near-copies", "pipeline-long-passages", "repeats-runs"}


def test_run_packs_documents(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.columns[:2] == ["doc_id", "piece"] and rows.count() > 0
