"""Exact deduplication by Grace hashing: records are split by hash until each bucket fits a table in memory.

1. Each task looks at its own rows first. An open-addressing table of complete
   texts gives every row a *representative*, the first equal text the task
   has seen. A text that half of all rows share thus leaves a task once.
2. The representatives' texts are split into buckets by a hash. Buckets that
   hold more bytes than a table may are split again, by another hash, until
   all fit. Spark's shuffle files are the spill files.
3. Each bucket's table compares complete texts and gives one decision for each
   representative, which a join on the representative's id hands to its rows.
   No group of copies is ever gathered: a representative has at most the rows
   of one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import written
from clicktrail.llm.text import as_texts, slices

#: What a table in memory may hold. Small buckets also spread a small corpus over many tasks.
BUCKET_BYTES = 4 << 20

LOCAL_SCHEMA = "doc_id bigint, rep_id bigint, text string, hash bigint, copies bigint, last_id bigint"
DECISION_SCHEMA = "rep_id bigint, keep_id bigint, group_size bigint, text_sha256 string"


class ContentTable:
    """An open-addressing hash table of complete contents, numbered in order of arrival."""

    def __init__(self):
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self.size = 0

    def add(self, content: bytes, hashed: int) -> int:
        """The number of ``content``, which is new if no equal content was added before."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (found := self.slots[at]) >= 0:
            if self.hashes[found] == hashed and self.contents[found] == content:
                return int(found)
            at = (at + 1) & mask
        self.slots[at] = len(self.contents)
        self.contents.append(content)
        self.hashes.append(hashed)
        self.size += len(content)
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        slots = np.full(4 * len(self.slots), -1, dtype=np.int64)
        mask = len(slots) - 1
        for number, hashed in enumerate(self.hashes):
            at = hashed & mask
            while slots[at] >= 0:
                at = (at + 1) & mask
            slots[at] = number
        self.slots = slots


def _contents(column: pa.Array) -> tuple[list[bytes], list[int]]:
    texts = as_texts(column)
    hashes = texts.byte_hash().of(texts.offsets[:-1], texts.offsets[1:]) >> np.uint64(1)
    data, bounds = texts.data.tobytes(), texts.offsets.tolist()
    return [data[a:b] for a, b in zip(bounds, bounds[1:])], hashes.tolist()


def _representatives(table_bytes: int):
    """Rows (doc_id, rep_id) for the documents, and rows (rep_id, text, hash, copies, last_id) for the representatives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        table, copies, last = ContentTable(), [], []

        def rows(**columns) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            types = {"text": pa.string()}
            names = ["doc_id", "rep_id", "text", "hash", "copies", "last_id"]
            kinds = [types.get(name, pa.int64()) for name in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in zip(names, kinds)], names
            )

        def representatives() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(copies), 500):
                part = slice(i, i + 500)
                yield rows(
                    rep_id=range(first + i, first + i + len(copies[part])),
                    text=[c.decode() for c in table.contents[part]],
                    hash=table.hashes[part],
                    copies=copies[part],
                    last_id=last[part],
                )

        for batch in slices(batches):
            ids, reps = batch.column("doc_id").to_pylist(), []
            for doc_id, content, hashed in zip(ids, *_contents(batch.column("text"))):
                number = table.add(content, hashed)
                if number == len(copies):
                    copies.append(0)
                    last.append(doc_id)
                copies[number] += 1
                last[number] = max(last[number], doc_id)
                reps.append(first + number)
            yield rows(doc_id=ids, rep_id=reps)
            if table.size > table_bytes:
                yield from representatives()
                first += len(copies)
                table, copies, last = ContentTable(), [], []
        yield from representatives()

    return run


def _decide(bucket: pa.Table) -> pa.Table:
    """The kept document, group size and digest for each representative of a bucket."""
    table, groups, kept, sizes = ContentTable(), [], [], []
    copies, last = bucket.column("copies").to_pylist(), bucket.column("last_id").to_pylist()
    contents, hashes = _contents(bucket.column("text").combine_chunks())
    for content, hashed, n, last_id in zip(contents, hashes, copies, last):
        number = table.add(content, hashed)
        if number == len(kept):
            kept.append(last_id)
            sizes.append(0)
        kept[number] = max(kept[number], last_id)
        sizes[number] += n
        groups.append(number)
    digests = [hashlib.sha256(c).hexdigest() for c in table.contents]
    return pa.table(
        {
            "rep_id": bucket.column("rep_id"),
            "keep_id": pa.array([kept[g] for g in groups], pa.int64()),
            "group_size": pa.array([sizes[g] for g in groups], pa.int64()),
            "text_sha256": pa.array([digests[g] for g in groups], pa.string()),
        }
    )


def _with_buckets(reps: DataFrame, bucket_bytes: int) -> DataFrame:
    """Adds ``bucket`` and ``depth``: a bucket is a prefix of the hash, ``depth`` bits long.

    Each level splits the buckets that are too large by one more bit, until
    all fit or hold a single hash. Only the prefixes of buckets over the limit
    come to the driver, and a good hash leaves hardly any.
    """
    prefix = lambda bits: F.shiftright("hash", 63 - bits)
    bytes_held = F.sum(F.octet_length("text").cast("long"))
    bits = (4 * (reps.agg(bytes_held).first()[0] or 0) // bucket_bytes).bit_length()
    out = reps.withColumn("depth", F.lit(bits)).withColumn("bucket", prefix(bits))
    while bits < 63:
        large = (
            out.where(F.col("depth") == bits)
            .groupBy("bucket")
            .agg(bytes_held.alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
            .where((F.col("bytes") > bucket_bytes) & (F.col("low") != F.col("high")))
        )
        found = [r["bucket"] for r in large.select("bucket").collect()]
        if not found:
            break
        split = (F.col("depth") == bits) & F.col("bucket").isin(found)
        bits += 1
        out = out.withColumn("depth", F.when(split, bits).otherwise(F.col("depth")))
        out = out.withColumn("bucket", F.when(F.col("depth") == bits, prefix(bits)).otherwise(F.col("bucket")))
    return out


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Groups documents whose whole texts are equal and keeps the one with the largest id.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty, so all empty texts are one group. Rows without a
    ``doc_id`` take no part. Rows that repeat a ``doc_id`` and its text are
    copies of each other and are all marked as kept or dropped together.

    Returns a row for each document: doc_id, keep_id (the document that
    stays), group_size, kept, text_sha256.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    local = written(docs.mapInArrow(_representatives(8 * bucket_bytes), LOCAL_SCHEMA), "exact-dedup")
    reps = _with_buckets(local.where("text is not null").drop("doc_id"), bucket_bytes)
    decisions = reps.groupBy("depth", "bucket").applyInArrow(_decide, DECISION_SCHEMA)
    return (
        local.where("doc_id is not null")
        .select("doc_id", "rep_id")
        .join(decisions, "rep_id")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )
