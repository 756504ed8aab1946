"""Bounded samples of labelled documents, on which the classifiers are fitted on the Spark driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Parts of a label's rows that are cut down to the sample's size before they meet.
PARTS = 32


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[pa.Array, np.ndarray, dict]:
    """Texts and labels of up to ``per_label`` documents of each label, and how many documents have each label.

    ``labels`` has doc_id and label, both without nulls. The sample is the
    documents whose hashed id is smallest, so it is the same on every run.
    The ids are chosen before any text is read, and are few enough to be sent
    to all tasks; the driver holds only the sampled texts.
    """
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ids = labels.select("doc_id", "label", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    for keys in (["label", "part"], ["label"]):
        first = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_label)
    table = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(ids.select("doc_id", "label").distinct()), "doc_id")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
        .combine_chunks()
    )
    texts = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
    return texts, np.array(table.column("label").to_pylist()), counts
