"""Removing long repeated byte strings, found as common-prefix intervals of a suffix array.

The suffixes of a group of texts are sorted, with the length of the prefix that
each shares with the one before. A scan with a stack turns these lengths into
intervals: all suffixes of an interval start with the same string. If the bytes
before them differ, the string can't be extended to the left for all of them,
and the interval is a *maximal repeat* with every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.repeats import Symbols, merged, repeated_windows
from clicktrail.llm.tables import written_alone
from clicktrail.llm.text import _BYTE_VALUES, as_texts, slices

WINDOW = 400
GRAM = 100


def suffix_array(data: np.ndarray, starts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``starts`` sorted by the ``longest`` symbols from there on, and the symbols that each shares with the one before.

    A symbol is a byte plus one, or 0 for the end of a text.
    Ranks of 7 bytes are doubled to ranks of 14, 28 and so on; the shared
    lengths are read off the same ranks, from the longest to the shortest.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64), np.zeros(8, np.uint64)])
    word = np.zeros(n, dtype=np.uint64)
    for k in range(7):  # seven symbols of nine bits
        word = word << np.uint64(9) | padded[k : k + n]
    length, ranks = 7, [np.unique(word, return_inverse=True)[1].astype(np.int32)]
    while length < longest:
        rank = ranks[-1]
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - length)] = rank[length:]
        after[: max(0, n - length)] += 1
        after += rank * np.int64(n + 1)
        ranks.append(np.unique(after, return_inverse=True)[1].astype(np.int32))
        length *= 2
    order = starts[np.argsort(ranks[-1][starts], kind="stable")]
    shared = np.zeros(len(order), dtype=np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        inside = (left < n) & (right < n)
        same = np.zeros(len(left), dtype=bool)
        same[inside] = rank[left[inside]] == rank[right[inside]]
        shared[1:][same] += length
        left[same] += length
        right[same] += length
        length //= 2
    for _ in range(6):  # the rest, symbol by symbol
        same = (padded[np.minimum(left, n)] == padded[np.minimum(right, n)]) & (left < n) & (right < n)
        shared[1:][same] += 1
        left[same] += 1
        right[same] += 1
    return order, shared


def maximal_repeats(texts: list[bytes], least: int, windows: list[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """The maximal repeats of ``least`` bytes or more, each as its length and all positions in the joined texts.

    No repeat runs over the end of a text. With ``windows``, only suffixes
    among the first so many of each text count.

    Each text is followed by an end symbol that sorts before every byte. So a
    suffix stands before all longer ones that start with it, whatever text comes
    next, and never between two of them.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.zeros(offsets[-1], dtype=np.uint16)
    inside = np.ones(len(data), dtype=bool)
    inside[offsets[1:] - 1] = False
    data[inside] = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint16) + 1
    counts = np.maximum(sizes - least + 1, 0) if windows is None else np.array(windows)
    text = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    if len(starts) < 2:
        return
    order, shared = suffix_array(data, starts, int(sizes.max()))
    owner = np.searchsorted(offsets, order, side="right") - 1
    room = offsets[owner + 1] - 1 - order
    shared[1:] = np.minimum(shared[1:], np.minimum(room[1:], room[:-1]))
    before = np.where(order > offsets[owner], data[order - 1].astype(np.int64), -1 - np.arange(len(order)))
    places = order - owner  # in the joined texts, without end symbols
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])  # differences of left neighbours up to each suffix
    long = np.concatenate([[False], shared[1:] >= least, [False]])
    begins, ends = np.flatnonzero(long[1:] & ~long[:-1]), np.flatnonzero(long[:-1] & ~long[1:])
    varied = changes[ends] > changes[begins]
    for begin, end in zip(begins[varied].tolist(), ends[varied].tolist()):
        stack = [(begin, 0)]
        for at, common in enumerate([*shared[begin + 1 : end + 1].tolist(), 0], begin + 1):
            low = at - 1
            while stack[-1][1] > common:
                low, length = stack.pop()
                if changes[at - 1] > changes[low]:
                    yield length, places[low:at]
            if common > stack[-1][1]:
                stack.append((low, common))


def _solve(window: int, rows: list[dict]) -> list[list[tuple[int, int, int]]]:
    texts, windows = [r["text"] for r in rows], [r["windows"] for r in rows]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    edges = np.zeros(offsets[-1] + 1, dtype=np.int64)  # +1 where a run of repeated windows begins, -1 where it ends
    for length, places in maximal_repeats(texts, window, windows):
        np.add.at(edges, places, 1)
        np.add.at(edges, places + length - window + 1, -1)
    repeated = np.cumsum(edges) > 0
    out = []
    for row, begin in zip(rows, offsets.tolist()):
        if row["weight"] > 1:
            out.append([(0, row["windows"], row["owner"])])
            continue
        own = np.concatenate([[False], repeated[begin : begin + row["windows"]], [False]])
        turns = np.flatnonzero(own[1:] != own[:-1]).tolist()
        out.append([(a, b, row["owner"]) for a, b in zip(turns[::2], turns[1::2])])
    return out


def _byte_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = as_texts(column)
    return _BYTE_VALUES[texts.data], texts.offsets


def _bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = as_texts(column)
    return texts.data.tobytes(), texts.offsets


BYTES = Symbols(_byte_values, _bytes, 1)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, as_text: bool = False) -> DataFrame:
    """Removes every byte covered by a ``window``-byte string that also starts anywhere else, in the same document or another.

    All occurrences go, and strings are judged on the input. Takes ``doc_id``
    (unique) and ``text`` and ignores other columns; a null text counts as
    empty. Returns doc_id, kept (the remaining bytes, which may break a
    character at a cut), n_bytes, n_removed and n_spans (removed runs). With
    ``as_text``, kept is a string without such broken characters.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where(F.octet_length("text") >= window).select(
        F.col("doc_id").alias("id"), "text", F.lit(1).cast("long").alias("weight"), F.col("doc_id").alias("owner")
    )
    runs = written_alone(lambda: repeated_windows(texts, BYTES, _solve, window, gram, BYTES), "repeats-runs").withColumnRenamed("id", "doc_id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = _bytes(part.column("text"))
            rows = []
            for begin, end, own in zip(offsets.tolist(), offsets[1:].tolist(), part.column("runs").to_pylist()):
                cuts = merged(own or [], window)
                edges = [0, *(x for cut in cuts for x in cut), end - begin]
                kept = b"".join(data[begin + a : begin + b] for a, b in zip(edges[::2], edges[1::2]))
                sizes = (end - begin, end - begin - len(kept), len(cuts))
                rows.append((kept.decode(errors="ignore") if as_text else kept, *sizes))
            kinds = [pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = f"doc_id bigint, kept {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint"
    return docs.join(runs, "doc_id", "left").mapInArrow(remove, schema)
