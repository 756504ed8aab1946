"""Removal of repeated bytes and words against comparing every window, also where keys are cut again."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clicktrail.llm import repeats
from clicktrail.llm.suffix_array import maximal_repeats, remove_repeated_bytes
from clicktrail.llm.suffix_tree import remove_repeated_words


def _texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(30))
    texts = [" ".join(word() for _ in range(rng.randint(0, 80))) for _ in range(40)]
    texts += [f"{word()} {word()}\t{passage} {word()}" for _ in range(25)]  # one passage in ever new surroundings
    texts += [texts[3], texts[3], texts[4] + " end", None, "", "ab " * 60, "x" * 500, passage]
    return texts


def _without_repeated_bytes(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in data for i in range(len(t) - window + 1))
    for number, text in enumerate(data):
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield number, bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), runs


def _without_repeated_words(texts, window):
    words = [(t or "").encode().split() for t in texts]
    first: dict[tuple, int] = {}
    for number, own in enumerate(words):
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), number)
    for number, own in enumerate(words):
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < number:
                gone[i : i + window] = [True] * window
        yield number, b" ".join(w for w, g in zip(own, gone) if not g).decode(), len(own), sum(gone)


@pytest.mark.parametrize("most", [1500, 2])
def test_bytes_match_comparing_every_window(documents, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_CONTENTS", most)
    texts = _texts()
    got = remove_repeated_bytes(documents(texts), window=30, gram=10).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in got) == list(_without_repeated_bytes(texts, 30))


@pytest.mark.parametrize("most", [1500, 2])
def test_words_match_comparing_every_window(documents, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_CONTENTS", most)
    texts = _texts()
    got = remove_repeated_words(documents(texts), window=6, gram=2).collect()
    assert sorted(map(tuple, got)) == list(_without_repeated_words(texts, 6))


def test_empty_tables(documents):
    assert remove_repeated_bytes(documents([])).collect() == []
    assert remove_repeated_words(documents([])).collect() == []


def test_maximal_repeats_have_all_occurrences():
    texts = [b"xabcabcy", b"zabcaw", b"qbcar"]
    joined = b"".join(texts)
    got = {(joined[places[0] : places[0] + n], tuple(sorted(places.tolist()))) for n, places in maximal_repeats(texts, 3)}
    assert got == {(b"abca", (1, 9)), (b"bca", (2, 10, 15)), (b"abc", (1, 4, 9))}


def test_a_repeat_at_the_end_of_a_text_hides_no_longer_one():
    texts = [b"pqrsA", b"pqr", b"sBzz", b"pqrsC"]  # the second text and the start of the third sort between the others
    got = {(n, tuple(sorted(places.tolist()))) for n, places in maximal_repeats(texts, 3)}
    assert got == {(3, (0, 5, 12)), (4, (0, 12))}
