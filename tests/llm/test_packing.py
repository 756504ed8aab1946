"""Packing: token ids against the tokenizer library, and sequences that hold every token once."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktrail.llm.packing import WordEncoder, pack, plan

PARTS = ["a", "The", "'s", "'", "ll", " ", "  ", "\n", "\t", "1", "23", ".", "!é", "ß", "日本", "́", "\xa0", "\x1c", "\x85"]
PARTS += ["<|endoftext|>", "😀", " ", "x" * 50, "Σ", "İ", "²", "ª", "\0", "\xad"]


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_are_those_of_the_library(tokenizer_path, library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(4000)]
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [library(t) for t in texts]


@pytest.mark.parametrize("scale", [1, 1000])
def test_plan_holds_every_piece_in_few_sequences(scale):
    rng = random.Random(5)
    histogram = {n: scale * k for n, k in Counter(rng.choices(range(1, 129), k=3000)).items()}
    groups, packed = plan(histogram, 128), Counter()
    for pieces, count in groups:
        assert count > 0 and sum(n * k for n, k in pieces.items()) <= 128
        packed.update({n: k * count for n, k in pieces.items()})
    assert packed == histogram
    least = -(-sum(n * k for n, k in histogram.items()) // 128)
    assert sum(count for _, count in groups) <= 1.01 * least + 1


def test_sequences_hold_every_token_once(documents, tokenizer_path, library):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["one", "two", "three", "four."], k=rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "long " * 700, "same text", "same text"]
    rows = pack(documents(texts), tokenizer_path, capacity=64).collect()
    ids = {i: [*library(t or ""), 0] for i, t in enumerate(texts)}
    sequences, seen = defaultdict(list), Counter()
    for r in rows:
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 64 * r["piece"] and len(own) == r["length"] <= 64
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        seen[r["doc_id"]] += r["length"]
    assert seen == {i: len(t) for i, t in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(seen.values()) / 64 + 1


def test_empty_table_gives_an_empty_result(documents, tokenizer_path):
    assert pack(documents([]), tokenizer_path).collect() == []
