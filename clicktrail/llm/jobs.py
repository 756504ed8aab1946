"""One job per operator over a folder of corpus tables: ``job(spark, data_dir) -> DataFrame``.

Each job applies its operator to the whole table and returns compact columns
(counts and digests) by which two runs, or two systems, can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language,
    packing,
    page_text,
    quality,
    suffix_array,
    suffix_tree,
    toxicity,
    vector_search,
    whitening,
)
from clicktrail.llm.tables import fold, load

#: From this score on a document counts as toxic, or as good.
DECISION_SCORE = 0.3


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of each document: number of tokens, SHA-256 of the ids and of the bytes they decode to."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_documents(load(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the words left after those go that an earlier document has in a row of 50."""
    out = suffix_tree.remove_repeated_words(load(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the bytes left after those go that repeat anywhere in a string of 400."""
    out = suffix_array.remove_repeated_bytes(load(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each document's pieces in training sequences of 2,048 tokens."""
    return packing.pack(load(spark, data_dir, "documents"), _tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays, the number of copies and the text's SHA-256."""
    return exact_dedup.exact_duplicates(load(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their sequences of four words."""
    return jaccard_join.near_duplicates(load(spark, data_dir, "documents"), size=4, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-scoring other vectors for every vector whose id is divisible by 20."""
    vectors = load(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; one fold in five is never learned from."""
    docs = load(spark, data_dir, "documents")
    known = docs.where(fold("doc_id", 5) != 0).select("doc_id", F.col("lang").alias("label"))
    out = language.identify_languages(docs, known)
    return out.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document; one fold in five is never learned from."""
    known = load(spark, data_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    out = quality.quality_scores(load(spark, data_dir, "documents"), known)
    return _decided(out, fold("doc_id", 5) == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document; one fold in four is never learned from."""
    known = load(spark, data_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    out = toxicity.toxicity_scores(load(spark, data_dir, "documents"), known)
    return _decided(out, fold("doc_id", 4) == 2)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of each vector, whose entries are first made whole numbers.

    A deviation beyond the range of a long is null.
    """
    vectors = whitening.finite_vectors(load(spark, data_dir, "embeddings"))
    out = whitening.whiten(vectors.select("vec_id", whitening.whole_numbers("values").alias("x")))
    return out.withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a character-level tokenizer line up in each document."""
    files = [_tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_documents(load(spark, data_dir, "documents"), *files)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    out = page_text.extract_text(load(spark, data_dir, "pages"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def _decided(scores: DataFrame, held_out) -> DataFrame:
    predicted = (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
