"""Exact top-k search by inner product with a three-phase uniform threshold.

Each vector is cut into parts, and each part gives a list of partial scores
that add up to the score.

1. Every task gathers the best entries of each of its lists. Their complete
   scores show how high the k-th best result is at least: the *cutoff*.
2. The cutoffs are sent to all tasks. An entry whose score reaches the cutoff
   has at least an even share of it in one of its lists, so the entries that
   reach this uniform threshold in some list suffice.
3. The missing parts of those entries' scores are resolved, and the best k stay.

Queries come in blocks of bounded size; each block meets every vector once in
each phase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicktrail.sources.storage import new_state_folder

SCALE = 64
PARTS = 2
BLOCK = 4096
STEP = 512

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of floor(SCALE * x); shorter ones are filled with zeros."""
    lists = column.to_pylist()
    width = max(map(len, lists), default=0) if width is None else width
    out = np.zeros((len(lists), width))
    for row, values in zip(out, lists):
        row[: len(values)] = values[:width]
    return np.floor(SCALE * out)


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores by part, query and vector. Exact: doubles hold the sums, or else Python's integers do."""
    bounds = np.linspace(0, queries.shape[1], PARTS + 1).astype(int)
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest >= 2**53:
        whole = np.vectorize(int, otypes=[object])
        queries, vectors = whole(queries), whole(vectors)
    return np.array([queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(bounds, bounds[1:])])


def _blocks(ids: np.ndarray, queries: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the queries with vector ids and partial scores; a query's own row scores lowest."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2 * STEP):
            part = batch.slice(at, 2 * STEP)
            vec_ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("embedding"), queries.shape[1])
            for q in range(0, len(ids), STEP):
                own = slice(q, q + STEP)
                yield own, vec_ids, _partial_scores(queries[own], vectors)


def _best(rows: list[np.ndarray], k: int) -> pa.RecordBatch:
    """The k best of each query, ties to the smaller vector id."""
    query, vector, score = (np.concatenate(c) for c in zip(*rows)) if rows else (np.empty(0, np.int64),) * 3
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(c[keep], pa.int64()) for c in (query, vector, score)], ["query_id", "vec_id", "score"])


def _entries(ids: np.ndarray, own: slice, vec_ids: np.ndarray, parts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query, vector and complete score of the chosen entries, without the queries' own rows."""
    rows, columns = np.nonzero(chosen & (ids[own][:, None] != vec_ids))
    total = parts[:, rows, columns].sum(axis=0)
    limit = 2**63 - 1024  # the nearest double below
    return ids[own][rows], vec_ids[columns], np.clip(total, -limit, limit).astype(np.int64)


def _shrunk(rows: list, k: int) -> list:
    best = _best(rows, k)
    return [tuple(c.to_numpy() for c in best.columns)]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner product, exactly.

    Both tables have vec_id and embedding; other columns are ignored. A
    component x counts as floor(64 * x). Vectors that are null, or hold a null
    or a component that isn't finite, take no part, and neither do rows without
    an id. A shorter vector counts as filled with zeros, scores beyond 64 bits
    as the largest such number. Ties go to the smaller vec_id. Returns
    query_id, rank from 1, vec_id and score; fewer than ``k`` rows if there are
    fewer vectors.
    """
    spark = vectors.sparkSession
    x = lambda v: v.cast("double")
    sound = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) != float("inf"))
    )
    prepared = lambda df: df.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries, vectors = prepared(queries), prepared(vectors)
    blocks = max(1, -(-queries.count() // BLOCK))
    folder = new_state_folder(spark, "top-k")
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks().sort_by("vec_id")
        ids = block.column("vec_id").to_numpy()
        _search(ids, _matrix(block.column("embedding")), vectors, k).write.parquet(f"{folder}/block={number}")
    found = spark.read.schema(FOUND + ", block int").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(ids: np.ndarray, queries: np.ndarray, vectors: DataFrame, k: int) -> DataFrame:
    """Entries that hold the ``k`` best of each query in one block of queries."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        for own, vec_ids, parts in _blocks(ids, queries, batches):
            chosen = np.zeros(parts.shape[1:], dtype=bool)
            for scores in parts:
                top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, : k + 1]
                np.put_along_axis(chosen, top, True, axis=1)
            rows.append(_entries(ids, own, vec_ids, parts, chosen))
            if len(rows) > 64:
                rows = _shrunk(rows, k)
        if rows:
            yield _best(rows, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = vectors.mapInArrow(gather, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    known = dict(gathered.select("query_id", "score").collect())  # one number for each query with k entries
    cutoff = np.array([known.get(i, -np.inf) for i in ids.tolist()], dtype=np.float64)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        for own, vec_ids, parts in _blocks(ids, queries, batches):
            enough = (parts >= (cutoff[own] / PARTS)[:, None]).any(axis=0)
            query, vector, score = _entries(ids, own, vec_ids, parts, enough)
            keep = score >= cutoff[own][np.searchsorted(ids[own], query)]
            rows.append((query[keep], vector[keep], score[keep]))
            if len(rows) > 64:
                rows = _shrunk(rows, k)
        if rows:
            yield _best(rows, k)

    return vectors.mapInArrow(resolve, FOUND)
