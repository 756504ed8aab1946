"""Cleans a corpus and packs it into training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns the
documents that it keeps; the last returns the packed sequences. A stage's
result is written before the next one reads it, so a lost executor or a restart
costs one stage at most. What a stage needs on the way is deleted as soon as it
has found what to drop, so that the stages' tables don't pile up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import exact_dedup, jaccard_join, jobs, packing, suffix_array, suffix_tree, toxicity
from clicktrail.llm.tables import fold, load, written, written_alone


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, taught by the ``labels`` table, doesn't reject."""
    known = load(spark, data_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(docs, known)
    return docs.join(scores.where(F.col("score") >= jobs.DECISION_SCORE), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of each document.

    A row that repeats a document's id counts as the same document. The later
    stages need unique ids.
    """
    dropped = written_alone(lambda: exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id"), "pipeline-exact-copies")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.select(docs.columns).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = written_alone(lambda: jaccard_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id"), "pipeline-near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that repeat.

    Strings of 400 bytes or more that occur more than once go everywhere. Of the
    shorter passages, those of 50 words or more stay in the first document that has them.
    """
    def without_long_passages() -> DataFrame:
        return suffix_array.remove_repeated_bytes(docs, as_text=True).select("doc_id", F.col("kept").alias("text"))

    left = written_alone(without_long_passages, "pipeline-long-passages")
    left = suffix_tree.remove_repeated_words(left, as_text=True).select("doc_id", F.col("kept").alias("text"))
    out = docs.drop("text", "n_chars").join(left, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return out.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
