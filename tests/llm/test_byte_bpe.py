"""Byte-level BPE against the tiktoken library, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken

from clicktrail.llm.byte_bpe import ByteBpe, decode_documents, encode_documents, read_ranks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PARTS = ["a", "The", "'s", "'", "ll", " ", "  ", "\n", "\t", "1", "23", ".", "!é", "ß", "日本", "́", "\xa0", "\x1c"]
PARTS += ["<|endoftext|>", "😀", " ", "x" * 50, "▁", "\0"]


def _library(path):
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_library(tokenizer_dir):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(5000)]
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        path = os.path.join(tokenizer_dir, name)
        bpe, library = ByteBpe(read_ranks(path)), _library(path)
        ids = bpe.encode(texts)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
        assert [bpe.decode(i) for i in ids] == [t.encode() for t in texts]


def test_documents_survive_the_round_trip(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    texts = ["Two words", None, "", "  indented\n\n\ttext ", "wörter " * 20_000, "same", "same"]
    encoded = encode_documents(documents(texts), path, decoded=True)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert {i: bytes(r["decoded"]).decode() for i, r in rows.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert rows[1]["token_ids"] == b"" and rows[5]["token_ids"] == rows[6]["token_ids"]
    assert dict(decode_documents(encoded, path).collect()) == {i: t or "" for i, t in enumerate(texts)}
    assert encode_documents(documents([]), path).collect() == []
