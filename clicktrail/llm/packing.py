"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters for the plan, and it has at most
as many entries as a sequence has tokens. The plan is made from it on the Spark
driver, at the same cost for any corpus:

1. A configuration says how many pieces of each length share a sequence. The
   linear program over all configurations (fewest sequences that hold every
   piece) is solved by multiplicative weights: each length has a price, the
   dearest configuration is found by dynamic programming over the capacity (a
   knapsack), it is used for a part of the pieces that it can serve, and their
   prices fall.
2. The solution is rounded down to whole sequences, and the pieces left over go
   best-fit into the free space of all sequences, longest first.

Pieces are numbered within their length without a shuffle of the pieces, and
each finds its sequence and place by looking its number up in the plan.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from clicktrail.llm.tables import written
from clicktrail.llm.text import slices
from clicktrail.llm.tokens import ChunkMemory, packed_ids

CAPACITY = 2048

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
PIECES_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
PLACED_NAMES = [column.split()[0] for column in PLACED.split(", ")]


# --- tokenising ---------------------------------------------------------------


#: How the tokenizer writes bytes as characters: those that print stand for themselves, the others follow from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: b for b in _PRINTED} | {b: 256 + n for n, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


class WordEncoder:
    """Ids of whole texts by a tokenizer that lowers case, drops white space and never merges across it.

    Texts are cut at spaces. A new chunk of Latin characters is split into
    words here, by the tokenizer's own pattern, and each new word goes straight
    to its merge model. Any other chunk takes the tokenizer's whole path.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.latin = regex.compile(r"[!-~\xa1-\xff]*").fullmatch
        self.words = regex.compile(json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.chunk_memory = ChunkMemory(self._encode_chunks)
        self.word_memory = ChunkMemory(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            mapped = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            yield packed_ids([t.id for t in self.merge(mapped)])

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        latin = [c for c in chunks if self.latin(c)]
        words = [[c.lower()] if c.isalpha() else self.words(c.lower()) for c in latin]
        known = dict(zip(latin, self.word_memory.ids(words)))
        for chunk in chunks:
            ids = known.get(chunk)
            yield packed_ids(self.tokenizer.encode(chunk, add_special_tokens=False).ids) if ids is None else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self.chunk_memory.ids([t.replace("\n", " ").split(" ") for t in texts])


@lru_cache(maxsize=2)
def _worker_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenises each whole text, adds ``end_id`` and cuts what is longer than ``capacity``.

    A row for each piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32, and task and nth, which number the pieces of a length.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = packed_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _worker_encoder(tokenizer_json), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for part in slices(batches):
            rows = []
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), PIECES_TYPES)], [f.split()[0] for f in PIECES.split(", ")]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


# --- the plan -----------------------------------------------------------------


def dearest_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The pieces that fit ``capacity`` together at the highest total price, as counts by index of ``lengths``.

    A knapsack by dynamic programming over the capacity; a length may be used
    any number of times.
    """
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    order = np.argsort(lengths)
    sizes, worth = lengths[order], prices[order]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            total = best[room - sizes[:n]] + worth[:n]
            top = int(total.argmax())
            if total[top] > best[room]:
                best[room], chosen[room] = total[top], top
    counts: Counter[int] = Counter()
    room = capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            counts[int(order[chosen[room]])] += 1
            room -= int(sizes[chosen[room]])
    return dict(counts)


def configurations(histogram: dict[int, int], capacity: int, steps: int = 150, share: float = 0.5) -> list[tuple[dict[int, int], int]]:
    """Configurations (pieces by length) and how many sequences use each, by multiplicative weights, rounded down.

    A length's price starts near its share of the capacity, slightly more for
    long pieces, which are harder to place. Each step serves a
    ``share`` of the pieces that its configuration could serve, and the prices
    of the lengths in it fall by how much of their pieces that was. What stays
    unserved after all steps is left to :func:`best_fit`.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[n] for n in sorted(histogram)], dtype=np.int64)
    weight = np.ones(len(lengths))
    out = []
    for _ in range(steps):
        open_ = np.flatnonzero(left > 0)
        if not len(open_):
            break
        found = dearest_configuration(lengths[open_], (lengths**1.05 * weight)[open_], capacity)
        index = open_[list(found)]
        copies = np.minimum(list(found.values()), left[index])
        times = int((left[index] // copies).min() * share)
        if times == 0:  # not a whole sequence: rounded down to none
            weight[index] *= 0.5
            continue
        weight[index] *= np.exp(-0.1 * times * copies / left[index])
        left[index] -= times * copies
        out.append(({int(lengths[i]): int(n) for i, n in zip(index, copies)}, times))
    return out


def best_fit(groups: list[tuple[dict[int, int], int]], left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Adds the pieces of ``left``, longest first, to the sequences with the least free space that suffices.

    Sequences with the same pieces are handled together, so the work depends on
    the number of different lengths and not on the number of pieces.
    """
    free: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for pieces, count in groups:
        free[capacity - sum(n * k for n, k in pieces.items())].append((pieces, count))
    rooms = sorted(free)

    def put(room: int, group: tuple[dict[int, int], int]) -> None:
        if not free[room]:
            if room not in free or (at := bisect_left(rooms, room)) == len(rooms) or rooms[at] != room:
                insort(rooms, room)
        free[room].append(group)

    for length in sorted(left, reverse=True):
        need = left[length]
        while need:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # no space: new sequences, each filled with as many as fit
                fit = min(need, capacity // length)
                count = need // fit
                put(capacity - fit * length, ({length: fit}, count))
                need -= fit * count
                continue
            room = rooms[at]
            pieces, count = free[room].pop()
            if not free[room]:
                rooms.pop(at)
            fit = min(need, room // length)
            used = min(count, need // fit)
            put(room - fit * length, (pieces | {length: pieces.get(length, 0) + fit}, used))
            if used < count:
                put(room, (pieces, count - used))
            need -= fit * used
    return [group for room in sorted(free) for group in free[room]]


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Groups of equal sequences, as (pieces by length, number of sequences), that hold exactly the histogram's pieces."""
    groups = configurations(histogram, capacity)
    left = Counter(histogram)
    for pieces, count in groups:
        left.subtract({n: k * count for n, k in pieces.items()})
    return best_fit(groups, {n: k for n, k in left.items() if k}, capacity)


# --- placing the pieces ---------------------------------------------------------


def _slots(groups: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length the runs of piece numbers that go to a group: first number, pieces in each sequence, first sequence, offset."""
    runs, first, sequence = defaultdict(list), Counter(), 0
    for pieces, count in groups:
        offset = 0
        for length, copies in pieces.items():
            runs[length].append((first[length], copies, sequence, offset))
            first[length] += copies * count
            offset += copies * length
        sequence += count
    return {length: tuple(np.array(c, dtype=np.int64) for c in zip(*own)) for length, own in runs.items()}


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text`` and ignores other columns. A null text counts
    as empty; it still has its end token. Rows that repeat a document are
    packed again. Returns a row for each piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset (the place in the sequence, without
    gaps from 0).
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity), "packing")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                first, copies, base, place_ = slots[int(n)]
                run = np.searchsorted(first, number[own], side="right") - 1
                at = number[own] - first[run]
                sequence[own] = base[run] + at // copies[run]
                offset[own] = place_[run] + at % copies[run] * n
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], PLACED_NAMES)

    return (
        pieces.join(counts.select("length", "task", before.alias("before")), ["length", "task"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
        .mapInArrow(place, PLACED)
    )
