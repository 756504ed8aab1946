"""Finding which fixed-length windows of a corpus occur more than once, without shuffling every window.

A *symbol* is a byte or a word, and a *window* is a given number of symbols in
a row. Windows are grouped by a key that depends on their content only: the
smallest hash among the shorter n-grams inside them. Neighbouring windows
mostly share it, so a text falls into *spans* of consecutive windows with one
key, and equal windows always meet under the same key:

1. Each text is cut into spans, which are kept as hashes and positions only.
2. Spans with equal content are counted. If a key has one content, all its
   windows repeat as often as that content does, and no text is looked at.
3. For keys with several contents, one text of each content is fetched, and
   a solver compares all windows in memory-sized groups of keys.
4. A key with too many contents, such as that of a very common line, is cut
   again by another key, and in the end by whole windows.

Each text gets the *runs* of its windows that repeat, with the smallest owner
(document) that has them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicktrail.llm.tables import written
from clicktrail.llm.text import RangeHash, as_texts, mix, slices

#: Bytes of span contents that one group of keys should hold, and contents from which a key is cut again.
GROUP_BYTES = 1 << 20
MOST_CONTENTS = 1500

SPANS = "id bigint, start bigint, windows bigint, key bigint, content bigint, weight bigint, owner bigint"
BODIES = "key bigint, content bigint, windows bigint, weight bigint, owner bigint, crowded boolean, text binary"
RUNS = "array<struct<first:bigint,last:bigint,owner:bigint>>"
SOLVED = f"key bigint, content bigint, runs {RUNS}"


@dataclass(frozen=True)
class Symbols:
    """How texts are read: ``values`` gives a 64-bit value for each symbol and each text's first symbol; ``width`` is bytes a symbol."""

    values: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    packed: Callable[[pa.Array], tuple[bytes, np.ndarray]]
    width: int


#: Finds the repeated windows of a group: (window, rows as dicts) -> for each row its runs.
Solver = Callable[[int, list[dict]], list[list[tuple[int, int, int]]]]


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1 : size - 1 + count])


def _cut(values: np.ndarray, offsets: np.ndarray, window: int, gram: int, level: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, key and content hash of each span; ``gram`` = ``window`` makes each window a span."""
    hashes = RangeHash(values)
    grams = mix(hashes.grams(gram) ^ np.uint64(level))
    # The low bits hold the place, so that of equal n-grams the first is the smallest, and a span has one of them.
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    place = sliding_minimum(grams & ~low | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & low
    ends = offsets[1:] - window + 1  # after a text's last window
    long = np.flatnonzero(ends > offsets[:-1])
    if not len(long):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    begins, ends = offsets[:-1][long], ends[long]
    starts = np.flatnonzero(place[1:] != place[:-1]) + 1
    text = np.searchsorted(begins, starts, side="right") - 1
    starts = np.union1d(starts[(text >= 0) & (starts < ends[text])], begins)
    text = np.searchsorted(begins, starts, side="right") - 1
    count = np.minimum(np.append(starts[1:], ends[-1]), ends[text]) - starts
    content = hashes.of(starts, starts + count - 1 + window)
    return long[text], starts - begins[text], count, grams[place[starts].astype(np.int64)].view(np.int64), content.view(np.int64)


def repeated_windows(texts: DataFrame, symbols: Symbols, solve: Solver, window: int, gram: int, inner: Symbols, level: int = 0) -> DataFrame:
    """For each text with windows that repeat, their runs: windows ``first`` to before ``last``, and the smallest owner.

    ``texts`` has id, text, weight (how many equal texts the row stands for)
    and owner. ``inner`` reads the contents handed to deeper levels. A window
    repeats if it has a total weight of two or more.
    """
    spark = texts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, *columns = _cut(*symbols.values(part.column("text")), window, window if level > 1 else gram, level)
            of = lambda name: part.column(name).take(pa.array(text))
            columns = [of("id"), *map(pa.array, columns), of("weight"), of("owner")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "windows", "key", "content", "weight", "owner"])

    spans = written(texts.mapInArrow(cut, SPANS), "repeats-spans")
    contents = spans.groupBy("key", "content").agg(
        F.sum("weight").alias("weight"), F.min("owner").alias("owner"), F.min(F.struct("id", "start", "windows")).alias("sample")
    )
    contents = contents.withColumn("contents", F.count("*").over(Window.partitionBy("key")))
    contents = written(contents.where("weight > 1 or contents > 1"), "repeats-contents")

    alone = contents.where("contents = 1").select(
        "key", "content", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("sample.windows").alias("last"), "owner")).alias("runs")
    )
    bodies = written(_bodies(texts, contents.where("contents > 1"), symbols, window), "repeats-bodies")
    size = bodies.where("not crowded").agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1

    def solve_group(group: pa.Table) -> pa.Table:
        rows = group.select(["weight", "owner", "windows", "key", "text"]).to_pylist()
        runs = [[{"first": a, "last": b, "owner": o} for a, b, o in own] for own in solve(window, rows)]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("owner", pa.int64())]))
        return pa.table({"key": group.column("key"), "content": group.column("content"), "runs": pa.array(runs, kind)})

    solved = bodies.where("not crowded").groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInArrow(solve_group, SOLVED)
    results = alone.unionByName(solved)
    crowded = bodies.where("crowded")
    if not crowded.isEmpty():
        # A content's two hashes make one id here, among the few contents of crowded keys.
        crowded = crowded.withColumn("id", F.xxhash64("key", "content"))
        deeper = repeated_windows(crowded.select("id", "text", "weight", "owner"), inner, solve, window, gram, inner, level + 1)
        results = results.unionByName(crowded.select("id", "key", "content").join(deeper, "id").drop("id"))
    found = spans.select("id", "start", "key", "content").join(results, ["key", "content"])
    moved = F.transform("runs", lambda r: F.struct((r.first + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last"), r.owner.alias("owner")))
    return found.select("id", moved.alias("runs")).groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _bodies(texts: DataFrame, contents: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """The symbols of one span of each content."""
    crowded = (F.col("contents") > MOST_CONTENTS).alias("crowded")
    wanted = contents.groupBy(F.col("sample.id").alias("id")).agg(
        F.collect_list(F.struct("sample.start", "sample.windows", "key", "content", "weight", "owner", crowded)).alias("spans")
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = symbols.width
        for part in slices(batches):
            data, offsets = symbols.packed(part.column("text"))
            rows = []
            for begin, spans in zip(offsets.tolist(), part.column("spans").to_pylist()):
                for s in spans:
                    at = (begin + s["start"]) * width
                    body = data[at : at + (s["windows"] - 1 + window) * width]
                    rows.append((s["key"], s["content"], s["windows"], s["weight"], s["owner"], s["crowded"], body))
            if rows:
                kinds = [pa.int64()] * 5 + [pa.bool_(), pa.binary()]
                names = ["key", "content", "windows", "weight", "owner", "crowded", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return texts.select("id", "text").join(wanted, "id").mapInArrow(take, BODIES)


def merged(runs: list[dict], window: int) -> list[tuple[int, int]]:
    """The symbols that the windows of ``runs`` cover, as maximal ranges in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"] - 1 + window) for r in runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out
