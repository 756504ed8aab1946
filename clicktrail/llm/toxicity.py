"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A document's features are the distinct character n-grams it contains, hashed.
Each is scaled by how much more often it occurs in toxic than in other
documents (the log-count ratio), and a logistic regression weighs the scaled
features. Common n-grams have a ratio near zero, so a long clean document
gathers no score from its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.samples import labelled_sample
from clicktrail.llm.text import Texts, as_texts, slices

GRAM = 5
BITS = 18
PER_LABEL = 2000
SCHEMA = "doc_id bigint, score double"


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        """The chance that each text is toxic."""
        doc, gram = _grams(texts, self.weights != 0)
        total = np.bincount(doc, self.weights[gram], minlength=len(texts)) + self.bias
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _grams(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text and hashed n-gram, for n-grams that are ``wanted``."""
    gram = (texts.byte_hash(lower=True).grams(GRAM) >> np.uint64(64 - BITS)).astype(np.int64)
    inside = np.ones(len(gram) + GRAM, dtype=bool)
    for back in range(1, GRAM):  # an n-gram never runs into the next text
        inside[np.maximum(texts.offsets[1:] - back, 0)] = False
    at = np.flatnonzero(inside[: len(gram)] if wanted is None else inside[: len(gram)] & wanted[gram])
    doc = np.searchsorted(texts.offsets, at, side="right") - 1
    pairs = np.unique((doc << BITS) | gram[at])
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _weigh(doc: np.ndarray, value: np.ndarray, gram: np.ndarray, toxic: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps of adapted length: a weight for each n-gram, and the bias."""
    weights, speed = np.zeros(1 << BITS), np.full(1 << BITS, 1e-8)
    bias, bias_speed = 0.0, 1e-8
    for _ in range(steps):
        total = np.bincount(doc, weights[gram] * value, minlength=len(toxic)) + bias
        error = (_chance(total) - toxic) / len(toxic)
        slope = np.bincount(gram, error[doc] * value, minlength=len(weights)) + 1e-5 * weights
        speed += slope * slope
        weights -= 0.1 * slope / np.sqrt(speed)
        bias_speed += error.sum() ** 2
        bias -= 0.3 * error.sum() / np.sqrt(bias_speed)
    return weights, bias


def fit(texts: Texts, toxic: np.ndarray, prior: float, steps: int = 80, sure: float = 3.0) -> ToxicityModel:
    """Fits the model on a sample of texts, ``toxic`` being 1 or 0 for each.

    ``prior`` is the share of toxic documents among all, which the sample need
    not have. N-grams whose log-count ratio is less than ``sure`` standard
    errors from zero get no weight.
    """
    toxic = toxic.astype(np.float64)
    if toxic.sum() in (0, len(toxic)):  # one kind or no document: nothing to tell apart
        return ToxicityModel(np.zeros(1 << BITS), 10.0 if len(toxic) and toxic[0] else -10.0)
    found, first = [], 0
    for part in texts.parts():
        doc, gram = _grams(part)
        found.append((doc + first, gram))
        first += len(part)
    doc, gram = (np.concatenate(column) for column in zip(*found))
    del found
    inside = np.bincount(gram, toxic[doc], minlength=1 << BITS)
    outside = np.bincount(gram, minlength=1 << BITS) - inside
    ratio = np.log((inside + 1) / (toxic.sum() + 2)) - np.log((outside + 1) / (len(toxic) - toxic.sum() + 2))
    ratio[np.abs(ratio) < sure * np.sqrt(1 / (inside + 1) + 1 / (outside + 1))] = 0
    used = ratio[gram] != 0
    doc, gram = doc[used], gram[used]
    weights, bias = _weigh(doc, ratio[gram], gram, toxic, steps)
    sampled = toxic.mean()
    bias += np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(weights * ratio, float(bias))


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """Scores each document's whole text; 1 is surely toxic.

    ``labels`` has doc_id and label (1 toxic, 0 not), the rows to learn from;
    at most ``per_label`` documents of each kind are used. Takes ``doc_id``
    and ``text`` from ``docs`` and ignores other columns. A null or very short
    text has no n-grams and gets the score of a text that says nothing.
    Returns doc_id and score.
    """
    texts, kinds, counts = labelled_sample(docs, labels.where("doc_id is not null and label in (0, 1)"), per_label)
    model = fit(as_texts(texts), kinds, counts.get(1, 0) / max(1, sum(counts.values())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = model.score(as_texts(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCHEMA)
