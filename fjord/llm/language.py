"""Language identification from character sequences.

A text is its counts of one- to three-letter sequences, hashed into buckets, weighted by how
few documents have each one (TF-IDF) and scaled to length 1. A sparse multinomial logistic
regression (``ftrl``) turns them into a score for each language, and a temperature, fitted on
examples held back from it, turns the scores into probabilities.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import text_slices
from fjord.llm.ftrl import fit_ftrl, fit_temperature, softmax
from fjord.llm.samples import class_sample

BUCKETS = 1 << 15
# Labelled documents of each language that the regression is fitted on.
PER_LANGUAGE = 1_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def letter_sequences(text: str | None) -> np.ndarray | None:
    """Buckets of every sequence of one to three characters in ``text``, whose runs of other
    characters than letters count as one space; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = _letters()[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, 32)
    codes = np.concatenate([[32], codes[is_letter | np.append(True, is_letter[:-1])], [32]]).astype(np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
    return np.concatenate([one, two, three]) >> np.uint32(17)


class LanguageModel(NamedTuple):
    languages: list[str]
    rarity: np.ndarray    # inverse document frequency of each bucket
    weights: np.ndarray   # buckets x languages, with the temperature applied

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        found = letter_sequences(text)
        if found is None or not self.languages:
            return UNKNOWN, 0.0
        x = (np.bincount(found, minlength=BUCKETS) * self.rarity).astype(np.float32)
        chances = softmax(x @ self.weights / max(float(np.sqrt(x @ x)), 1e-9))
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``docs`` (id, text) each bucket occurs, and the number with letters."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(BUCKETS + 1, np.int64)
        for rows in text_slices(batches):
            for text in rows.column(1).to_pylist():
                found = letter_sequences(text)
                if found is not None:
                    here = np.zeros(BUCKETS + 1, bool)
                    here[found] = here[BUCKETS] = True
                    holding += here
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holding[held])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS + 1, np.int64)
    for r in docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals[:BUCKETS], int(totals[BUCKETS])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Fit on the rows of ``docs`` that name a language. Document frequencies come from all of
    them, the weights from about ``PER_LANGUAGE`` of each language. Without such rows, the
    model knows no language."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang")).where("lang is not null")
    holding, total = _document_frequencies(docs.select("id", "text"))
    rarity = np.log((1 + total) / (1 + holding)) + 1
    sample, totals = class_sample(docs, "lang", "id", PER_LANGUAGE)

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            kept = []
            for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                found = letter_sequences(text)
                if found is not None:
                    at, n = np.unique(found, return_counts=True)
                    value = n * rarity[at]
                    kept.append((lang, at, value / np.sqrt(value @ value)))
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*kept), (pa.string(), pa.list_(pa.int32()),
                                                                  pa.list_(pa.float32())))],
                    names=["lang", "at", "value"])

    table = (sample.select("lang", "text").mapInArrow(examples, "lang string, at array<int>, value array<float>")
             .toArrow())
    languages = sorted(totals)
    if not table.num_rows:
        return LanguageModel([], rarity, np.zeros((BUCKETS, 0), np.float32))
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    at = [x.values.to_numpy() for x in table["at"]]
    value = [x.values.to_numpy().astype(float) for x in table["value"]]
    # every fifth example of each language is held back, so a language with fewer keeps all
    back = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        back[np.flatnonzero(labels == label)[4::5]] = True
    fitted = np.flatnonzero(~back)
    weights = fit_ftrl([at[i] for i in fitted], [value[i] for i in fitted], labels[fitted], BUCKETS,
                       len(languages), rate=2.0, l1=0.01, l2=0.01, epochs=3)
    scores = np.array([value[i] @ weights[at[i]] for i in np.flatnonzero(back)])
    return LanguageModel(languages, rarity, (weights * fit_temperature(scores, labels[back])).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, lang_pred and score, the probability of that language.
    Texts without a letter, null ones too, are ``und`` with score 0."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = [known.value.predict(t) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
