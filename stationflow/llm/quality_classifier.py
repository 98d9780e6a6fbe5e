"""Quality scores from a hashed word n-gram logistic regression, trained with follow-the-regularised-leader.

A text becomes a set of hashed features: its words, pairs of neighbouring
words, and pairs and triples of word *shapes* (``Word``, ``WORD!!``,
``word***``, the word before repeated). Shapes let the model judge words it
has never seen. The score of a text is the sparse dot product of its features
with the weights, through the logistic function.

Training follows the regularised leader (FTRL-Proximal) over a bounded sample
of labelled documents. Only their feature numbers travel to the driver, and
only the weights, an array of fixed size, travel back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import map_batches
from stationflow.llm.learning import labelled_sample

_BITS = 18
_CACHED_WORDS = 200_000
_SAME = np.uint64(0x5BD1E995_9D3F2C4B)
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_LOWER, _UPPER, _DIGIT = re.compile(r"[^\W\d_A-Z]+"), re.compile(r"[A-Z]+"), re.compile(r"[0-9]+")


def word_shape(word: str) -> str:
    """Runs of lower case, upper case and digits as ``a``, ``A`` and ``0``; other characters stay."""
    return _DIGIT.sub("0", _LOWER.sub("a", _UPPER.sub("A", word)))[:12]


class _Hashes(dict):
    """Hash pairs (word, shape) by word, forgotten when too many words have been seen."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        pair = xxhash.xxh3_64_intdigest(word), xxhash.xxh3_64_intdigest(word_shape(word))
        self[word] = pair
        return pair


def features(text: str, hashes: dict) -> np.ndarray:
    """The distinct feature numbers of a text, below ``2 ** _BITS``."""
    pairs = np.array([hashes[w] for w in text.split()], dtype=np.uint64).reshape(-1, 2)
    if not len(pairs):
        return np.zeros(0, np.int64)
    words, shapes = pairs[:, 0], pairs[:, 1]
    shapes[1:][words[1:] == words[:-1]] = _SAME
    mixed = [
        words * _MIX[0],
        (words[:-1] * _MIX[1]) ^ (words[1:] * _MIX[2]),
        (shapes[:-1] * _MIX[0]) ^ (shapes[1:] * _MIX[1]),
        (shapes[:-2] * _MIX[2]) ^ (shapes[1:-1] * _MIX[0]) ^ (shapes[2:] * _MIX[1]),
    ]
    return np.unique((np.concatenate(mixed) * _MIX[1]) >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature number, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, numbers: np.ndarray) -> float:
        """Probability of label 1; a text without words gets the lowest score."""
        if not len(numbers):
            return 0.0
        margin = self.weights[numbers].sum(dtype=np.float64) / np.sqrt(len(numbers)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def fit_ftrl(
    rows: list[tuple[int, np.ndarray]],
    epochs: int = 4,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.5,
) -> QualityModel:
    """FTRL-Proximal over ``(label, feature numbers)``; both labels get the same total weight.

    Without any row the model gives every text with words the score 0.5.
    """
    size = 1 << _BITS
    z, n, intercept, seen = np.zeros(size + 1), np.zeros(size + 1), size, [max(1, sum(l == k for l, _ in rows)) for k in (0, 1)]

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, numbers = rows[i]
            if not len(numbers):
                continue
            at = np.append(numbers, intercept)
            values = np.append(np.full(len(numbers), 1 / np.sqrt(len(numbers))), 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label
            gradient = error * values * len(rows) / (2 * seen[label])
            square = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha * w
            n[at] += square
    final = weights(np.arange(size + 1))
    return QualityModel(final[:size].astype(np.float32), float(final[size]))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on at most ``max_rows`` labelled documents of each label."""
    sample = labelled_sample(documents.select(id_col, text_col), labels, label_col, max_rows, id_col)

    def numbers(labels_, texts):
        hashes = _Hashes()
        return labels_, [features(t or "", hashes).astype(np.int32).tobytes() for t in texts]

    rows = map_batches(sample.select("label", text_col), numbers, {"label": "int", "numbers": "binary"}).collect()
    ordered = sorted((r["label"], bytes(r["numbers"])) for r in rows)
    return fit_ftrl([(label, np.frombuffer(data, np.int32)) for label, data in ordered])


def score_documents(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1: higher means that label 1 is likelier.

    One row comes back per input row, repeated rows included. A null or empty
    text, or one of white space, scores 0. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(ids, texts):
        hashes = _Hashes()
        return ids, [shared.value.score(features(t or "", hashes)) for t in texts]

    rows = documents.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return map_batches(rows, score, {id_col: "bigint", "score": "double"})


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores at least ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text_col)

    def run(batches):
        hashes = _Hashes()
        for batch in batches:
            good = [shared.value.score(features(t or "", hashes)) >= threshold for t in batch.column(at).to_pylist()]
            yield batch.take([i for i, g in enumerate(good) if g]) if any(good) else batch.slice(0, 0)

    return documents.mapInArrow(run, documents.schema)
