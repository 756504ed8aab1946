"""Language identification with averaged subword embeddings and a linear softmax, trained in numpy.

A text's subwords are its byte n-grams, hashed. Their embeddings are averaged
and a linear layer gives each language's chance. Embeddings and layer are
trained together by stochastic gradient descent on a bounded sample. One part
of the sample is held back to fit the softmax temperature and the score below
which a prediction is better rejected.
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

GRAM = 4
BITS = 16
DIMENSIONS = 16
PER_LANGUAGE = 500
UNKNOWN = "und"


def _grams(texts: Texts) -> np.ndarray:
    """The hashed n-gram from each byte on; 2**BITS where it would leave its text."""
    out = np.full(len(texts.data), 1 << BITS, dtype=np.int64)
    gram = texts.byte_hash(lower=True).grams(GRAM) >> np.uint64(64 - BITS)
    out[: len(gram)] = gram
    for back in range(1, GRAM):
        ends = texts.offsets[1:] - back
        out[ends[ends >= 0]] = 1 << BITS
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # for each language the share of the result that each hashed n-gram adds
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, texts: Texts) -> np.ndarray:
        """For each text the chance of each language."""
        gram = _grams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(texts.offsets))
        if len(full):
            counts = np.add.reduceat(gram < 1 << BITS, texts.offsets[full], dtype=np.int64)
            for k, row in enumerate(self.table):
                sums[full, k] = np.add.reduceat(row[gram], texts.offsets[full], dtype=np.float64) / np.maximum(counts, 1)
        return _softmax((sums + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: Texts, languages: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.5, precision: float = 0.99) -> LanguageModel:
    """Fits the model; a fifth of the sample only calibrates temperature and rejection.

    Predictions at or over ``least_score`` were right in at least a
    ``precision`` share of the held-back texts.
    """
    names, label = np.unique(languages.astype(str), return_inverse=True)
    rng = np.random.default_rng(11)
    order = rng.permutation(len(label))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    if len(names) < 2:
        return LanguageModel(list(names), np.zeros((len(names), (1 << BITS) + 1), np.float32), np.zeros(len(names)))
    gram = np.concatenate([_grams(part) for part in texts.parts()])
    embedding = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(train), batch):
            docs = train[at : at + batch]
            own = [gram[texts.offsets[d] : texts.offsets[d + 1]] for d in docs]
            own = [g[g < 1 << BITS] for g in own]
            used, place = np.unique(np.concatenate(own), return_inverse=True)
            share = np.zeros((len(docs), len(used)))
            ends = np.cumsum([len(g) for g in own])
            for k, g in enumerate(own):
                share[k] = np.bincount(place[ends[k] - len(g) : ends[k]], minlength=len(used)) / max(1, len(g))
            mean = share @ embedding[used]
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(docs)), label[docs]] -= 1
            back = share.T @ (error @ layer.T)
            layer -= step * mean.T @ error / len(docs) * 10
            bias -= step * error.mean(axis=0) * 0.1
            embedding[used] -= step * back * 10
    table = np.zeros((len(names), (1 << BITS) + 1), np.float32)
    table[:, :-1] = (embedding @ layer).T
    return _calibrated(LanguageModel(list(names), table, bias), texts, label, held, precision)


def _calibrated(model: LanguageModel, texts: Texts, label: np.ndarray, held: np.ndarray, precision: float) -> LanguageModel:
    if not len(held):
        return model
    logits = np.log(np.maximum(np.concatenate([model.scores(part) for part in texts.parts()])[held], 1e-30))
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(held)), label[held]], 1e-12)).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    chance = _softmax(logits / temperature)
    best = np.argsort(-chance.max(axis=1), kind="stable")
    right = np.cumsum((chance.argmax(axis=1) == label[held])[best]) / np.arange(1, len(held) + 1)
    good = np.flatnonzero(right >= precision)
    least = chance.max(axis=1)[best[good[-1]]] if len(good) else 1.0
    return LanguageModel(model.languages, model.table, model.bias, float(temperature), float(least))


def identify_languages(docs: DataFrame, known: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Predicts the language of each document from its whole text.

    ``known`` has doc_id and label, the languages to learn from; at most
    ``per_language`` documents of each are used. Takes ``doc_id`` and ``text``
    from ``docs`` and ignores other columns. Returns doc_id, lang_pred, score
    (the chance of that language) and rejected (the score is below the
    calibrated limit). A null text, or one without a letter, is ``und`` with
    score 0 and rejected; so is every text when nothing is known.
    """
    texts, labels, _ = labelled_sample(docs, known.where("doc_id is not null and label is not null"), per_language)
    model = fit(as_texts(texts), labels)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lettered = np.array(part.column("lettered").to_pylist(), dtype=bool) & bool(model.languages)
            chance = model.scores(as_texts(part.column("text"))) if model.languages else np.zeros((part.num_rows, 1))
            names = np.array(model.languages or [UNKNOWN], dtype=object)[chance.argmax(axis=1)]
            score = np.where(lettered, chance.max(axis=1), 0.0)
            names[~lettered] = UNKNOWN
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(~lettered | (score < model.least_score))],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, rejected boolean"
    )
