"""The sample of labelled documents holds those with the smallest hashed ids of each label."""

from pyspark.sql import functions as F

from clicktrail.llm.samples import labelled_sample


def test_smallest_hashes_of_each_label(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 895, 0).otherwise(1).alias("label"))
    texts, found, counts = labelled_sample(docs, labels, 40)
    ranked = [r.doc_id for r in docs.where("doc_id < 895").orderBy(F.xxhash64("doc_id")).limit(40).collect()]
    assert sorted(map(int, texts.to_pylist())) == sorted(ranked + [895, 896, 897, 898, 899])
    assert list(found).count(0) == 40 and counts == {0: 895, 1: 5}
