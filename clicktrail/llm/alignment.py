"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

The first tokenizer works on bytes, the second on characters with bytes as a
fallback. Their tokens are linked where their byte ranges overlap.

1. Texts are cut before single spaces, which neither tokenizer ever merges
   across, and each distinct chunk is aligned once per Python worker. The
   tokenizers' own spans are the coarse cuts; where a character is split over
   several tokens, the bytes that the tokens stand for give the exact ones.
2. Documents are dealt with in blocks of a few megabytes. A block names each of
   its id pairs once, with the number of its documents that hold it linked.
   Summed over the blocks, that is the pair's count.
3. The counts go back to the blocks that hold the pair, not to each link.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from clicktrail.llm.tables import written
from clicktrail.llm.text import slices

BLOCK_BYTES = 8 << 20

#: Distinct chunks remembered by one worker, some 330 bytes each.
REMEMBERED = 700_000

#: How the byte-level tokenizer writes bytes: those that print stand for themselves, the others follow from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


class Aligner:
    """Aligned chunks, by number. A chunk starts with a space, which is left out here and which the second tokenizer adds by itself."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = sorted((i, token) for token, i in self.first.get_vocab(with_added_tokens=False).items())
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.sides = Side([bytes(map(_BYTE_OF.__getitem__, t)) for _, t in vocabulary], "|"), Side(
            [self._piece_bytes(i) for i in range(self.second.get_piece_size())], ";"
        )
        # A space that starts the text or follows white space, or that ends the text, doesn't start a chunk.
        self.odd_space = regex.compile(r"(?:\A|\s) | \Z").search
        self.cut = regex.compile(r"(?<=\S) (?=.)", regex.DOTALL).split
        self.clear()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each chunk its tokens of both tokenizers, its groups, 1 if its bytes differ, and its place and number of links.
        self.figures, self.links = Rows(6), Rows(1)

    def chunks(self, text: str) -> list[str]:
        """``text`` cut where both tokenizers always end a token."""
        return self.cut(text) if self.odd_space(text) else text.split(" ")

    def numbers(self, chunked: list[list[str]]) -> list[np.ndarray]:
        """The number of each chunk of each text."""
        if len(self.known) > REMEMBERED:
            self.clear()
        new = set().union(*chunked).difference(self.known)
        # White space at a text's end would run into the next chunk.
        alone = [c for c in new if c[-1].isspace()]
        for part in [list(new.difference(alone)), *([c] for c in alone)]:
            if part:
                self._add(part)
        get = self.known.__getitem__
        return [np.fromiter(map(get, chunks), np.int64, len(chunks)) for chunks in chunked]

    def _add(self, chunks: list[str]) -> None:
        """Aligns ``chunks`` as one text."""
        text = " ".join(chunks)
        whole = b" " + text.encode()
        one, two = self.first.encode(" " + text, add_special_tokens=False), self.second.encode(text, return_type="proto")
        a, b = np.array(one.ids), np.array([p.id for p in two.pieces])
        if not all(side.spell(ids) == whole for side, ids in zip(self.sides, (a, b))):
            if len(chunks) > 1:  # find the chunks that a tokenizer changes
                self._add(chunks[: len(chunks) // 2])
                self._add(chunks[len(chunks) // 2 :])
            else:
                self._remember(chunks, [""], np.array([[0, 0, 0, 1, 0, 0]]), np.empty((0, 1), np.int64))
            return
        width = byte_places(whole)
        a_ends = self.sides[0].ends(a, width[np.array(one.offsets)[:, 1]])
        b_ends = self.sides[1].ends(b, np.array([p.end for p in two.pieces]) + 1)
        last = np.cumsum([len(c.encode()) + 1 for c in chunks])

        stretches = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        first = np.diff(stretches, prepend=0) > 0
        common, stretches = stretches[~first], stretches[first]  # a stretch lies in one token of either side: a link
        links = a[np.searchsorted(a_ends, stretches)] << 32 | b[np.searchsorted(b_ends, stretches)]
        counts = [np.diff(np.searchsorted(ends, last, side="right"), prepend=0) for ends in (a_ends, b_ends, common, stretches)]
        places = np.cumsum(counts[3]) - counts[3]

        group = np.concatenate([np.searchsorted(common, a_ends) * 2, np.searchsorted(common, b_ends) * 2 + 1])
        inner = np.diff(group, append=-1) == 0  # the next token is in the same half of the same group
        names = np.concatenate([self.sides[0].names(a, inner[: len(a)]), self.sides[1].names(b, inner[len(a) :])])
        names = names[np.argsort(group, kind="stable")].tolist()
        cuts = [0, *np.cumsum(counts[0] + counts[1]).tolist()]
        texts = ["".join(names[x:y]) for x, y in zip(cuts, cuts[1:])]
        self._remember(chunks, texts, np.stack([*counts[:3], np.zeros_like(last), places, counts[3]], axis=1), links[:, None])

    def _remember(self, chunks: list[str], groups: list[str], figures: np.ndarray, links: np.ndarray) -> None:
        self.known.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        self.groups += groups
        figures[:, 4] += self.links.size
        self.figures.add(figures)
        self.links.add(links)


class Side:
    """The vocabulary of one tokenizer: the bytes of each id, and its digits with what follows them in a list of groups."""

    def __init__(self, tokens: list[bytes], end: str):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        self.inner = np.array([f"{i}," for i in range(len(tokens))], dtype=object)
        self.last = np.array([f"{i}{end}" for i in range(len(tokens))], dtype=object)

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def ends(self, ids: np.ndarray, coarse: np.ndarray) -> np.ndarray:
        """Where each token ends. The tokenizer's own spans don't cut characters; the bytes of the tokens that share one do."""
        shared = np.diff(coarse, append=coarse[-1] + 1) <= 0
        shared |= np.diff(coarse, prepend=-1) <= 0
        return np.where(shared, np.cumsum(self.lengths[ids]), coarse)

    def names(self, ids: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return np.where(inner, self.inner[ids], self.last[ids])


class Rows:
    """A growing table of whole numbers."""

    def __init__(self, width: int):
        self.data, self.size = np.empty((1024, width), np.int64), 0

    def add(self, rows: np.ndarray) -> None:
        end = self.size + len(rows)
        if end > len(self.data):
            self.data = np.concatenate([self.data[: self.size], np.empty((end, self.data.shape[1]), np.int64)])
        self.data[self.size : end] = rows
        self.size = end


def byte_places(text: bytes) -> np.ndarray:
    """The byte at which each character of a UTF-8 text starts, and the text's length."""
    return np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))


@lru_cache(maxsize=2)
def _worker_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


_DOCS = "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, places binary, times binary, pairs array<bigint>, held array<int>"
_DOC_TYPES = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]


def _aligned_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """A row for each document with its distinct links as places in the block's list of pairs.

    The first row of a block has that list, and how many of its documents hold each pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(tokenizer_json, piece_model)
        block = TaskContext.get().partitionId() << 32
        for part in slices(batches, size=BLOCK_BYTES):
            rows, held = [], []
            ids = part.column("doc_id").to_pylist()
            at = 0
            for inner in slices(iter([part])):
                texts = inner.column("text").to_pylist()
                for numbers in aligner.numbers([aligner.chunks(t) if t else [] for t in texts]):
                    rows.append((block, ids[at], *_summary(aligner, numbers, held)))
                    at += 1
            pairs, places = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            cuts = np.cumsum([len(p) for p, _ in held])[:-1]
            places = [p.astype("<u4").tobytes() for p in np.split(places, cuts)]
            documents = np.bincount(np.concatenate([np.frombuffer(p, "<u4") for p in places]), minlength=len(pairs))
            columns = [list(c) for c in zip(*rows)] + [places, [t.astype("<u4").tobytes() for _, t in held]]
            none = [None] * (len(rows) - 1)
            columns += [[pairs, *none], [documents.astype(np.int32), *none]]
            names = [c.split()[0] for c in _DOCS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _DOC_TYPES)], names)
            block += 1

    return docs.mapInArrow(run, _DOCS)


def _summary(aligner: Aligner, numbers: np.ndarray, held: list) -> tuple:
    """Figures of one text; its distinct pairs and how often each is linked go to ``held``."""
    own = aligner.figures.data[numbers]
    a, b, groups, differs = own[:, :4].sum(axis=0).tolist()
    if differs or not len(numbers):
        held.append((np.empty(0, np.int64), np.empty(0, np.int64)))
        return 0, 0, 0, 0, ""
    before = np.cumsum(own[:, 5]) - own[:, 5]
    at = np.repeat(own[:, 4] - before, own[:, 5])
    at += np.arange(len(at))
    held.append(np.unique(aligner.links.data[at, 0], return_counts=True))
    text = "".join(map(aligner.groups.__getitem__, numbers.tolist()))[:-1]
    return a, b, groups, len(at), hashlib.sha256(text.encode()).hexdigest()


def align_documents(docs: DataFrame, tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """Aligns the tokens of two tokenizers over each whole text, without special tokens.

    A space comes before each text. Texts that are null or empty, or that one of
    the tokenizers doesn't reproduce byte by byte, have no tokens: zeros and an
    empty digest. Takes ``doc_id`` and ``text`` and ignores other columns; a
    repeated row counts as a document of its own.

    Returns per row doc_id, n_a and n_b (tokens of each), n_groups (between bytes
    where both end a token), n_links (overlapping pairs), n_best (links whose id
    pair is in as many documents as any pair with the same first id), count_sum
    (the documents that hold the pair linked, summed over the links) and
    groups_sha256 (of the ids in order, written as ``a1,a2|b1;a3|b2,b3``).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = json.dumps(json.load(file))
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(_aligned_documents(docs, tokenizer_json, piece_model), "alignment")

    named = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "own"))
    counts = named.groupBy(F.col("own.pairs").alias("pair")).agg(F.sum("own.held").alias("count"))
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_first))
    back = named.select("block", "place", F.col("own.pairs").alias("pair")).join(counts, "pair").drop("pair")

    def finish(counted: pa.Table, own: pa.Table) -> pa.Table:
        count = np.zeros(counted.num_rows, np.int64)
        best = np.zeros(counted.num_rows, bool)
        place = counted.column("place").to_numpy()
        count[place], best[place] = counted.column("count").to_numpy(), counted.column("best").to_numpy()
        sums = []
        for places, times in zip(own.column("places").to_pylist(), own.column("times").to_pylist()):
            places, times = np.frombuffer(places, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(times[best[places]].sum()), int((times * count[places]).sum())))
        n_best, count_sum = zip(*sums)
        out = own.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        out = out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
        return out.append_column("groups_sha256", own.column("groups_sha256"))

    result = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    own = rows.withColumnRenamed("block", "own_block").drop("pairs", "held")
    return back.groupBy("block").cogroup(own.groupBy("own_block")).applyInArrow(finish, result)
