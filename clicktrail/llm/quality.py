"""Document quality from random-indexing word vectors and a small neural network, in numpy.

Every word has a fixed random *index vector*. A word's *word vector* is the sum
of the index vectors of the words next to it in the sampled documents, so words
used alike have similar vectors. A document is the mean of its words' vectors,
with the share of its words that the sample does not know and of those that
repeat the word before. A two-layer network turns that into a probability,
whose temperature is fitted on a part of the sample kept back for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.samples import labelled_sample
from clicktrail.llm.text import Texts, as_texts, mix, slices

DIMENSIONS = 32
SLOTS = 1 << 17
PER_LABEL = 2000


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words before each text."""
    starts, ends, before = texts.words()
    return texts.byte_hash().of(starts, ends), before


@dataclass(frozen=True)
class WordVectors:
    """Vectors of known words in an open table: a word's slot is its hash modulo SLOTS, and holds one word."""

    keys: np.ndarray
    vectors: np.ndarray

    def pooled(self, texts: Texts) -> np.ndarray:
        """For each text the mean word vector, the share of unknown words and the share of words that repeat the last."""
        words, before = _words(texts)
        out = np.zeros((len(texts), self.vectors.shape[1] + 2))
        full = np.flatnonzero(np.diff(before))
        if not len(full):
            return out
        slot = (words % np.uint64(SLOTS)).astype(np.int64)
        known = self.keys[slot] == words
        slot[~known] = SLOTS  # the vector there is zero
        repeats = np.zeros(len(words), dtype=bool)
        repeats[1:] = words[1:] == words[:-1]
        repeats[before[full]] = False
        count = np.diff(before)[full, None]
        out[full, :-2] = np.add.reduceat(self.vectors[slot], before[full], axis=0) / count
        out[full, -2] = np.add.reduceat(~known, before[full], dtype=np.int64) / count[:, 0]
        out[full, -1] = np.add.reduceat(repeats, before[full], dtype=np.int64) / count[:, 0]
        return out


def index_words(texts: Texts, least: int = 5) -> WordVectors:
    """Word vectors of the words that occur ``least`` times or more; of those that share a slot, the most frequent."""
    found = [_words(part) for part in texts.parts()]
    words = np.concatenate([own for own, _ in found])
    before = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(cuts) for _, cuts in found]))])
    names, place, seen = np.unique(words, return_inverse=True, return_counts=True)
    # Index vectors: a random sign for each dimension, drawn from the word's hash.
    bits = mix(names.copy())[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64) & np.uint64(1)
    index = bits.astype(np.float32) * 2 - 1
    context = np.zeros((len(names), DIMENSIONS), dtype=np.float32)
    inner = np.ones(max(0, len(words) - 1), dtype=bool)
    cuts = before[1:-1]
    inner[cuts[(cuts > 0) & (cuts < len(words))] - 1] = False  # neighbours are of one text
    left = np.flatnonzero(inner)
    for k in range(DIMENSIONS):
        context[:, k] = np.bincount(place[left], index[place[left + 1], k], minlength=len(names))
        context[:, k] += np.bincount(place[left + 1], index[place[left], k], minlength=len(names))
    length = np.linalg.norm(context, axis=1, keepdims=True)
    context /= np.maximum(length, 1e-9)
    often = np.flatnonzero(seen >= least)
    often = often[np.argsort(seen[often], kind="stable")]
    slot = (names[often] % np.uint64(SLOTS)).astype(np.int64)
    keys, vectors = np.zeros(SLOTS, dtype=np.uint64), np.zeros((SLOTS + 1, DIMENSIONS), dtype=np.float32)
    keys[slot], vectors[slot] = names[often], context[often]
    return WordVectors(keys, vectors)


@dataclass(frozen=True)
class QualityModel:
    words: WordVectors
    center: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0
    shift: float = 0.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.maximum((pooled - self.center) / self.spread @ first + first_bias, 0)
        return hidden @ second + second_bias

    def score(self, texts: Texts) -> np.ndarray:
        """The chance that each text is good."""
        return _chance(self.logits(self.words.pooled(texts)) / self.temperature + self.shift)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(texts: Texts, good: np.ndarray, prior: float, hidden: int = 32, epochs: int = 200, rate: float = 0.01) -> QualityModel:
    """Fits word vectors and network on a sample, ``good`` being 1 or 0 for each text.

    ``prior`` is the share of good documents among all. A fifth of the sample
    is kept from the network and only sets the temperature.
    """
    words = index_words(texts)
    pooled = np.concatenate([words.pooled(part) for part in texts.parts()])
    center, spread = (pooled.mean(axis=0), pooled.std(axis=0) + 1e-6) if len(good) else (np.zeros(DIMENSIONS + 2), np.ones(DIMENSIONS + 2))
    rng = np.random.default_rng(5)
    width = pooled.shape[1]
    weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    if good.sum() in (0, len(good)):  # one kind or no document: nothing to tell apart
        sure = 10.0 if len(good) and good[0] else -10.0
        return QualityModel(words, center, spread, (weights[0], weights[1], np.zeros(hidden), sure))
    order = rng.permutation(len(good))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = (pooled - center) / spread, good.astype(np.float64)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), 256):
            rows, step = train[at : at + 256], step + 1
            before = x[rows] @ weights[0] + weights[1]
            active = np.maximum(before, 0)
            error = (_chance(active @ weights[2] + weights[3]) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (before > 0)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), active.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            for w, slope, m, v in zip(weights, slopes, first, second):  # Adam
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(words, center, spread, (weights[0], weights[1], weights[2], float(weights[3][0])))
    sampled = good.mean()
    shift = float(np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled)))
    logits, wanted = model.logits(pooled[held]), y[held]
    loss = lambda t: -np.log(np.maximum(np.where(wanted == 1, _chance(logits / t), 1 - _chance(logits / t)), 1e-12)).mean()
    temperature = float(min(np.geomspace(0.2, 20, 41), key=loss)) if len(held) else 1.0
    return replace(model, temperature=temperature, shift=shift)


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """Scores each document's whole text; 1 is surely good.

    ``labels`` has doc_id and label (1 good, 0 not), the rows to learn from; at
    most ``per_label`` documents of each kind are used. Takes ``doc_id`` and
    ``text`` from ``docs`` and ignores other columns. A null text scores as an
    empty one. Returns doc_id and score.
    """
    texts, kinds, counts = labelled_sample(docs, labels.where("doc_id is not null and label in (0, 1)"), per_label)
    model = fit(as_texts(texts), kinds, counts.get(1, 0) / max(1, sum(counts.values())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = model.score(as_texts(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")
