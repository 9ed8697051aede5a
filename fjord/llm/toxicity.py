"""Toxicity scores from hashed word sequences.

A text is the set of its words, its pairs of neighbours, and its pairs with one or two words
between them. Endings vary in many languages, so each word also counts by its first letters. A
logistic regression (``ftrl``) gives each a weight; its L1 penalty leaves few
of them, which fit into a small broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.decontamination import split_words
from fjord.llm.frames import text_slices
from fjord.llm.ftrl import fit_ftrl
from fjord.llm.samples import labelled

BUCKETS = 1 << 20
# Letters (bytes of UTF-8) that stand for a word with any ending.
STEMS = (4, 5)
# Labelled documents of each class that the regression is fitted on.
PER_CLASS = 3_000


def word_sequences(text: str | None) -> np.ndarray:
    """Buckets (from 1) of every word, stem and word pair of ``text``."""
    words = split_words(text)
    one = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = [(one[:-gap] * np.uint32(0x9E3779B1) ^ one[gap:]) * np.uint32(0x85EBCA77) + np.uint32(gap)
             for gap in (1, 2, 3) if len(one) > gap]
    stems = [np.fromiter((zlib.crc32(w[:n], n) for w in words), np.uint32, len(words)) for n in STEMS]
    return np.concatenate([one * np.uint32(0xC2B2AE3D), *stems, *pairs]) % np.uint32(BUCKETS - 1) + np.uint32(1)


class ToxicityModel(NamedTuple):
    features: np.ndarray  # buckets with a weight, ascending
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(BUCKETS, np.float32)
        weights[self.features] = self.weights
        return weights

    def score(self, text: str | None, dense: np.ndarray) -> float:
        """The probability that ``text`` is toxic; ``dense`` is ``self.dense()``."""
        found = word_sequences(text)
        found = np.unique(found[dense[found] != 0])
        return float(1 / (1 + np.exp(-(self.bias + dense[found].sum(dtype=float)))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Fit on about ``PER_CLASS`` documents of either label (1: toxic). The bias follows the
    shares of all labels. Without labels of both kinds, every text scores the one's share, or
    0 without any."""
    sample, totals = labelled(docs, labels.where(F.col(label_col).isin(0, 1)), label_col, PER_CLASS, id_col)

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(pa.int32()),
                 pa.array([np.unique(word_sequences(t)) for t in rows.column(1).to_pylist()],
                          pa.list_(pa.int32()))], names=["label", "at"])

    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), 30.0 if 1 in totals else -30.0)
    table = (sample.select("_label", F.col(text_col).alias("text"))
             .mapInArrow(examples, "label int, at array<int>").toArrow())
    toxic = table["label"].to_numpy()
    at = [np.append(0, x.values.to_numpy()) for x in table["at"]]
    weights = fit_ftrl(at, [np.ones(len(x)) for x in at], toxic, BUCKETS, 2, rate=1.0, l1=8.0, l2=0.0, epochs=4)
    weights = weights[:, 1] - weights[:, 0]
    drawn = np.log(max(1, toxic.sum()) / max(1, (1 - toxic).sum()))
    bias = weights[0] + np.log(totals[1] / totals[0]) - drawn
    kept = np.flatnonzero(weights[1:]) + 1
    return ToxicityModel(kept, weights[kept].astype(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id and score, the probability that its text is toxic. Null
    and empty texts score what a text without weighted words does."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, dense = known.value, known.value.dense()
        for rows in text_slices(batches):
            scores = [model.score(t, dense) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
