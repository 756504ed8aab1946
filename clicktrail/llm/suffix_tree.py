"""Removing long repeated word sequences, found as deep nodes of suffix trees.

The suffixes of all documents are split into groups by a part of their
content, and each group has a tree of its own that fits in memory. A tree is
built from the root down, and only where two suffixes or more still share their
path: most suffixes end at the first edge. A node as deep as the wanted length
is a repeat, with all suffixes below it as its occurrences.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.repeats import Symbols, merged, repeated_windows
from clicktrail.llm.tables import written_alone
from clicktrail.llm.text import as_texts, slices

WINDOW = 50
GRAM = 12
EDGE = 10
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

Suffix = tuple[int, int]  # text and position


def deep_nodes(texts: list[bytes], suffixes: list[Suffix], depth: int, width: int = 8) -> Iterator[list[Suffix]]:
    """The suffixes below each node at ``depth`` symbols that has two or more; a symbol is ``width`` bytes.

    An edge holds up to EDGE symbols.
    """
    level = [(0, suffixes)]
    while level:
        at, together = level.pop()
        if at == depth:
            yield together
            continue
        end = min(at + EDGE, depth)
        branches: dict[bytes, list[Suffix]] = defaultdict(list)
        for text, place in together:
            branches[texts[text][(place + at) * width : (place + end) * width]].append((text, place))
        level += [(end, below) for below in branches.values() if len(below) > 1]


def _solve(window: int, rows: list[dict]) -> list[list[tuple[int, int, int]]]:
    texts = [r["text"] for r in rows]
    # The smallest document that has each window; none if only one text has it.
    owners = [[r["owner"] if r["weight"] > 1 else None] * r["windows"] for r in rows]
    by_key = defaultdict(list)
    for text, row in enumerate(rows):
        by_key[row["key"]] += [(text, place) for place in range(row["windows"])]
    for suffixes in by_key.values():
        for node in deep_nodes(texts, suffixes, window):
            smallest = min(rows[text]["owner"] for text, _ in node)
            for text, place in node:
                owners[text][place] = smallest
    return [_runs(own) for own in owners]


def _runs(owners: list[int | None]) -> list[tuple[int, int, int]]:
    out, begin = [], 0
    for at in range(1, len(owners) + 1):
        if at == len(owners) or owners[at] != owners[begin]:
            if owners[begin] is not None:
                out.append((begin, at, owners[begin]))
            begin = at
    return out


def _word_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = as_texts(column)
    starts, ends, before = texts.words()
    return texts.byte_hash().of(starts, ends), before


def _packed_words(column: pa.Array) -> tuple[bytes, np.ndarray]:
    values, before = _word_values(column)
    return values.tobytes(), before


def _packed_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = as_texts(column)
    return np.frombuffer(texts.data.tobytes(), np.uint64), texts.offsets // 8


def _packed(column: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = as_texts(column)
    return texts.data.tobytes(), texts.offsets // 8


#: Words as 64-bit hashes; contents of words are handed on as such hashes.
WORDS = Symbols(_word_values, _packed_words, 8)
PACKED_WORDS = Symbols(_packed_values, _packed, 8)


def _without_words(text: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """The text without the given ranges of words, each with the white space up to the next word."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = [0, *(starts[x] for cut in cuts for x in cut), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, as_text: bool = False) -> DataFrame:
    """Removes every word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    The document with the smallest id keeps a shared passage, and windows are
    judged on the input. Words are runs of bytes other than space and tab to
    carriage return. Takes ``doc_id`` (unique) and ``text`` and ignores other
    columns; a null text has no words. Returns doc_id, kept (the remaining
    words joined by spaces), n_words and n_removed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where("text is not null").select(
        F.col("doc_id").alias("id"), "text", F.lit(1).cast("long").alias("weight"), F.col("doc_id").alias("owner")
    )
    runs = written_alone(lambda: repeated_windows(texts, WORDS, _solve, window, gram, PACKED_WORDS), "repeats-runs").withColumnRenamed("id", "doc_id")
    earlier = F.filter("runs", lambda r: r.owner < F.col("doc_id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, own in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                text, cuts = (text or "").encode(), merged(own or [], window)
                words = text.split()
                edges = [0, *(x for cut in cuts for x in cut), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                left = _without_words(text, cuts) if as_text else b" ".join(kept)
                rows.append((left.decode(), len(words), len(words) - len(kept)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "kept", "n_words", "n_removed"])

    joined = docs.join(runs.select("doc_id", earlier.alias("runs")), "doc_id", "left")
    return joined.mapInArrow(remove, "doc_id bigint, kept string, n_words bigint, n_removed bigint")
