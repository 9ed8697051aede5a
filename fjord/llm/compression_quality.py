"""Text quality from compression: a text compresses better with a dictionary of texts like it.

One zstandard dictionary is built from good documents and one from bad ones. The difference
between a text's compressed sizes, divided by its length, becomes a score by a logistic curve
fitted on labelled documents that no dictionary has seen. Texts are compressed in blocks of
a few kilobytes, so that a long text does not outgrow the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import text_slices
from fjord.llm.samples import labelled

BLOCK = 2048
DICTIONARY_BYTES = 256 << 10
# Bytes of one passage in a dictionary.
PASSAGE = 256
LEVEL = 3
# Labelled documents of each class: half of them for a dictionary, half for the curve.
PER_CLASS = 1_500


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    low: float     # the middle difference of bad documents, and of good ones
    high: float
    slope: float
    bias: float

    def chance(self, difference: np.ndarray) -> np.ndarray:
        """The probability of a good text. Past the middle of either class, differences count
        a twentieth, so that extreme texts don't flatten the curve where classes meet."""
        x = _bounded(difference, self.low, self.high)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.bias, -30, 30)))


def _bounded(x: np.ndarray, low: float, high: float) -> np.ndarray:
    inside = np.clip(x, low, high)
    return inside + (x - inside) / 20


class SizeDifference:
    """Bytes that the good dictionary saves over the bad one, for each byte of a text."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_checksum=False, write_content_size=False, write_dict_id=False) for d in (good, bad)]

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            return 0.0
        good, bad = (sum(len(c.compress(b)) for b in _blocks(data)) for c in self.compressors)
        return (bad - good) / len(data)


def _blocks(data: bytes) -> list[bytes]:
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    """The whole texts if they fit, else the passages that recur most in all their blocks. Texts
    with few of those leave room, which an even share of every block fills."""
    blocks = [b for text in texts for b in _blocks(text.encode("utf-8", "surrogatepass"))]
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks) or b"\n" * 8
    common = zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=PASSAGE, d=8).as_bytes()
    share = -(-(DICTIONARY_BYTES - len(common)) // len(blocks))
    return b"".join(b[:share] for b in blocks)[:DICTIONARY_BYTES - len(common)] + common


def _curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a weighted logistic regression with a slight pull to 0."""
    scale = max(1e-9, float(np.abs(x).max(initial=0)))
    columns, w = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(columns @ w, -30, 30)))
        gradient = columns.T @ (weight * (p - good)) + 1e-3 * w
        curvature = (columns * (weight * p * (1 - p))[:, None]).T @ columns + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curvature, gradient)
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text") -> QualityModel:
    """Fit on about ``PER_CLASS`` documents of either label (1: good), weighted to the shares of
    all labels. Without labels of both kinds, every text gets the one's score, or 1."""
    sample, totals = labelled(docs, labels.where(F.col(label_col).isin(0, 1)), label_col, PER_CLASS, id_col)
    if len(totals) < 2:
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, 0.0, 0.0, -30.0 if 0 in totals else 30.0)
    rows = sample.select("_label", F.col(text_col).alias("text")).where("text != ''").toArrow()
    texts: dict[int, list[str]] = {0: [], 1: []}
    for label, text in zip(rows["_label"].to_pylist(), rows["text"].to_pylist()):
        texts[label].append(text)
    good, bad = _dictionary(texts[1][::2]), _dictionary(texts[0][::2])
    difference = SizeDifference(good, bad)
    x = [np.array([difference(t) for t in texts[label][1::2]]) for label in (0, 1)]
    weight = [np.full(len(v), totals[label] / max(1, len(v))) for label, v in enumerate(x)]
    low, high = sorted(float(np.median(v)) if len(v) else 0.0 for v in x)
    slope, bias = _curve(_bounded(np.concatenate(x), low, high), np.repeat([0, 1], [len(v) for v in x]), np.concatenate(weight))
    return QualityModel(good, bad, low, high, slope, bias)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id and score, the probability that its text is good. Null
    and empty texts save nothing with either dictionary and score accordingly."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        difference = SizeDifference(model.good, model.bad)
        for rows in text_slices(batches):
            x = np.array([difference(t) for t in rows.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.chance(x), pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
