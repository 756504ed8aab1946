"""Byte-level BPE through sentencepiece, with a model serialised directly from the ranked vocabulary.

A rank file lists byte strings in the order in which they were merged. Each
becomes a sentencepiece piece: its bytes are mapped to one character each, and
its score is its negative rank, so that sentencepiece merges in the same order.
Normalisation is switched off. Texts are split into pre-tokens by the pattern
that belongs to the vocabulary, and each is encoded separately. Decoding looks
the ids up in the inverse mapping.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import slices
from clicktrail.llm.tokens import ChunkMemory, packed_ids

#: White space as Unicode defines it; Python's own \s has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Pre-tokens: English contractions, then runs of letters, digits and other signs with one space before, then white space.
PRE_TOKENS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

_FIRST_CHARACTER = 0x100
_AS_CHARACTERS = {b: _FIRST_CHARACTER + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 text and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without a gap")
    return [token for _, token in ranked]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer: a number, a 32-bit float or a string of bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    n &= 2**64 - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the id after the last rank means unknown."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, token.decode("latin-1").translate(_AS_CHARACTERS).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def _as_text(token: bytes) -> str | None:
    try:
        return token.decode()
    except UnicodeDecodeError:
        return None


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes], pattern: str = PRE_TOKENS):
        self.tokens = tokens
        self.whole = {text: packed_ids([rank]) for rank, token in enumerate(tokens) if (text := _as_text(token)) is not None}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.pre_tokens = regex.compile(pattern).findall
        # A space inside a run of white space that goes on after it: the run is one pre-token there.
        self.long_space = regex.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)").search
        self.memory = ChunkMemory(self._encode_chunks)
        self.spaced = ChunkMemory(lambda chunks: self._encode_chunks(chunks, " "))

    def _encode_chunks(self, chunks: list[str], before: str = "") -> list[bytes]:
        # A chunk of letters is one pre-token, which spares most chunks the pattern.
        parts = [[before + c] if c.isalpha() else self.pre_tokens(before + c) for c in chunks]
        new = list(set().union(*parts))
        mapped = [t.encode().decode("latin-1").translate(_AS_CHARACTERS) for t in new]
        ids = self.pieces.encode(mapped, num_threads=1) if new else []
        # A pre-token that is in the vocabulary is never split, even where merging in order would not reach it.
        known = {t: self.whole.get(t) or packed_ids(i) for t, i in zip(new, ids)}
        return [b"".join(map(known.__getitem__, own)) for own in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        heads, tails = [], []
        for text in texts:
            if self.long_space(text):
                heads.append(self.pre_tokens(text))
                tails.append([])
            else:
                first, *rest = text.split(" ")
                heads.append([first])
                tails.append(rest)
        return [a + b for a, b in zip(self.memory.ids(heads), self.spaced.ids(tails))]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for; an id outside the vocabulary is an error."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _worker_bpe(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    return ByteBpe(list(tokens), pattern)


def _tokens_of(packed: bytes) -> tuple[bytes, ...]:
    return tuple(map(base64.b64decode, packed.split(b"\n")))


def _packed(ranks_path: str) -> bytes:
    """The vocabulary as the driver sends it to the tasks: a fixed megabyte, whatever the corpus holds."""
    return b"\n".join(map(base64.b64encode, read_ranks(ranks_path)))


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PRE_TOKENS, decoded: bool = False) -> DataFrame:
    """Encodes each whole text; special tokens are ordinary text.

    Takes ``doc_id`` and ``text`` and ignores other columns. A null text counts
    as empty and has no ids. Returns doc_id and token_ids, packed as
    little-endian unsigned 32-bit integers in a binary column; with
    ``decoded`` also the bytes that the ids decode to.
    """
    packed = _packed(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(_tokens_of(packed), pattern)
        for part in slices(batches):
            ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            columns = [part.column("doc_id"), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(bpe.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"][: len(columns)])

    schema = "doc_id bigint, token_ids binary" + ", decoded binary" * decoded
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The inverse: doc_id and text from doc_id and token_ids; bytes that are not UTF-8 become replacement characters."""
    packed = _packed(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(_tokens_of(packed), PRE_TOKENS)
        for batch in batches:
            texts = [bpe.decode(ids or b"").decode(errors="replace") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids").mapInArrow(run, "doc_id bigint, text string")
