"""Rank documents by quality from pairwise preferences (Bradley-Terry).

A document's score is a weighted sum of measures of its writing. The weights make
good documents win against bad ones: logistic loss on the differences between the
measures of a preferred document and those of another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import LOWER, BYTE_VALUES, lines, mix, slices, words
from quayside.llm.tables import texts

#: Labelled documents that the weights are learned from, at most; those with the smallest hashes of their ids.
SAMPLE = 20_000
PAIRS = 40_000
STEPS = 400
#: Scores from here on are predicted as good.
CUTOFF = 0.3

_BYTES = np.arange(256)
_CLASSES = {
    "small": (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
    "capital": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "white": np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
    "stop": np.isin(_BYTES, [44, 46]),
    "bar": _BYTES == 124,
}


def measures(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: shares of kinds of characters, length, and how far words and lines repeat."""
    found, rows = words(column), lines(column)
    counts = {}
    for name, members in _CLASSES.items():
        sums = np.concatenate([[0], np.cumsum(members[found.data])])
        counts[name] = sums[found.offsets[1:]] - sums[found.offsets[:-1]]
    size, n_words, n_lines = np.maximum(np.diff(found.offsets), 1), np.maximum(np.diff(found.first), 1), np.diff(rows.first)
    hashes, owner = found.hashes(BYTE_VALUES[LOWER]), found.rows
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(column)) if len(found) else np.zeros(len(column))
    other = size - sum(counts[k] for k in ("small", "capital", "digit", "white", "stop"))
    distinct = _distinct(hashes, owner, len(column))
    return np.column_stack([
        counts["small"] / size, counts["capital"] / size, counts["digit"] / size, other / size,
        counts["stop"] / n_words, counts["bar"] / n_words, size / n_words, np.log(n_words), distinct / n_words, distinct / n_words**0.8,
        again / n_words, n_lines / n_words, _distinct(rows.hashes(), rows.rows, len(column)) / n_lines,
    ])


def _distinct(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each of ``count`` texts has."""
    _, first = np.unique(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(owner[first], minlength=count)


@dataclass
class Ranker:
    """Weights of the standardised measures and their squares; ``cut`` is the score from which documents count as good."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    scale: float = 1.0

    def terms(self, found: np.ndarray) -> np.ndarray:
        found = np.clip((found - self.mean) / self.spread, -8, 8)
        return np.hstack([found, found**2 / 8])

    def raw(self, found: np.ndarray) -> np.ndarray:
        return self.terms(found) @ self.weights

    def score(self, found: np.ndarray) -> np.ndarray:
        """Between 0 and 1; CUTOFF at ``cut``."""
        return 1 / (1 + np.exp(-np.clip((self.raw(found) - self.cut) / self.scale, -30, 30)) * (1 - CUTOFF) / CUTOFF)


def fit(found: np.ndarray, good: np.ndarray, seed: int = 7) -> Ranker:
    """Learn from measured documents and whether each is good.

    The cut is the quantile of all scores that makes the fewest mistakes on them.
    With good or bad documents alone there is no preference: all score 0.5.
    """
    if good.all() or not good.any():
        width = found.shape[1]
        return Ranker(np.zeros(width), np.ones(width), np.zeros(2 * width), math.log(CUTOFF / (1 - CUTOFF)))
    rng = np.random.default_rng(seed)
    ranker = Ranker(found.mean(axis=0), found.std(axis=0) + 1e-9, np.zeros(2 * found.shape[1]))
    terms = ranker.terms(found)
    ahead = terms[rng.choice(np.flatnonzero(good), PAIRS)] - terms[rng.choice(np.flatnonzero(~good), PAIRS)]
    moment, speed = np.zeros(terms.shape[1]), np.zeros(terms.shape[1])
    for step in range(1, STEPS + 1):
        lost = 1 / (1 + np.exp(np.clip(ahead @ ranker.weights, -30, 30)))
        slope = ahead.T @ lost / PAIRS - 1e-4 * ranker.weights
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        ranker.weights += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    scores = terms @ ranker.weights
    order = np.argsort(scores)
    mistakes = np.concatenate([[0], np.cumsum(good[order])]) + np.concatenate([np.cumsum(~good[order][::-1])[::-1], [0]])
    level = int(mistakes.argmin())
    ranker.cut = float(scores[order[max(0, level - 1) : level + 1]].mean())
    ranker.scale = float(scores.std()) / 4 + 1e-9
    return ranker


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.record_batch([part.column("good"), pa.array(list(measures(part.column("text"))), pa.list_(pa.float64()))], ["good", "measures"])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> Ranker:
    """Learn from the labels (1: good, 0: bad, null: none), of which at most ``sample`` are used."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), (F.col(label_col) == 1).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc"), "good").limit(sample)
    rows = texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc").select("text", "good").mapInArrow(_measured, "good boolean, measures array<double>").limit(2 * sample).toArrow()
    width = measures(pa.array([""])).shape[1]
    return fit(np.array(rows.column("measures").to_pylist(), float).reshape(-1, width), np.array(rows.column("good").to_pylist(), bool))


def _scores(ranker: Ranker):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part.column("doc"), pa.array(ranker.score(measures(part.column("text"))))], ["doc", "score"])

    return run


def score_quality(docs: DataFrame, ranker: Ranker, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc`` and ``score``, 0 to 1. A null text scores like an empty one."""
    return texts(docs, id_col, text_col).mapInArrow(_scores(ranker), "doc long, score double")


def _good(ranker: Ranker, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(ranker.score(measures(part.column(text))) >= CUTOFF))

    return run


def keep_good(docs: DataFrame, ranker: Ranker, text_col: str = "text") -> DataFrame:
    """The rows, with all columns, whose text is predicted as good."""
    return docs.mapInArrow(_good(ranker, text_col), docs.schema)
