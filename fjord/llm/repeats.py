"""Removal of passages that an earlier document has too.

A passage is a number of words in a row. Every text is seeded with anchors: of every passage, the
short run of words with the smallest hash. The same passage in two documents thus has the same
anchor, and there is about one anchor for every five words. A join of anchors finds those that
several documents hold. From there, matches are extended both ways: the passages around a shared
anchor, and only those, are compared as a whole, and overlapping ones add up to the longest repeat.

Copies of a whole text are found by the same join and need no comparison of their passages. An
anchor or passage that very many documents hold is reduced to its first document in each task
before the shuffle, and the joins back are of single rows, which adaptive execution splits.
Documents are never paired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import new_folder, packed_texts, saved, text_slices, unpacked
from fjord.llm.word_hashes import sequence_hashes, text_hash, word_hashes

# Words of an anchor; passages are longer.
ANCHOR = 5
# Rows without an id come after all others.
_LAST = (1 << 63) - 1
_ONE = np.uint64(1)


def _passages(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every passage and of its anchor. Both are even; odd hashes are of whole texts."""
    passages = sequence_hashes(words, length) & ~_ONE
    if not len(passages):
        return passages, passages
    runs = sequence_hashes(words, min(ANCHOR, length))
    anchors = runs[:len(passages)].copy()
    for i in range(1, len(runs) - len(passages) + 1):
        np.minimum(anchors, runs[i:len(passages) + i], out=anchors)
    return passages, anchors & ~_ONE


def _whole(words: np.ndarray) -> np.uint64:
    return text_hash(words) | _ONE


def _rows(ids: pa.Array, hashes: list[np.ndarray]) -> pa.RecordBatch:
    row = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    values = np.concatenate([np.zeros(0, np.uint64), *hashes])
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), ids.take(pa.array(row))], names=["hash", "id"])


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """The distinct anchors of every document, and one hash of its whole text."""

    def seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = []
            for text in rows.column(1).to_pylist():
                words = word_hashes(text)
                enough = len(words) >= length
                found.append(np.append(np.unique(_passages(words, length)[1]), _whole(words)) if enough else words[:0])
            yield _rows(rows.column(0), found)

    return docs.select("id", "text").mapInArrow(seed, "hash long, id long")


def _shared(rows: DataFrame) -> DataFrame:
    """Those ``rows`` (hash, id) whose hash several ids have, with ``first``, the smallest of them."""
    holders = (rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .where("first < last").select("hash", "first"))
    return rows.join(holders.hint("merge"), "hash").select("id", "hash", "first")


def _lists(rows: DataFrame) -> DataFrame:
    """The hashes of each id: no more than its text has words."""
    return rows.groupBy("id").agg(F.collect_list("hash").alias("hashes"))


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    for batch in batches:
        for i, size, text, hashes in zip(*(batch.column(k) for k in range(4))):
            held = hashes.values.to_numpy().view(np.uint64) if hashes.is_valid else np.zeros(0, np.uint64)
            yield i.as_py(), unpacked(text.as_py(), size.as_py()), held


def _with_lists(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    return packed_texts(docs).join(lists.hint("merge"), "id", how).select("id", "size", "text", "hashes")


def _extended(texts: DataFrame, length: int) -> DataFrame:
    """The distinct passages around the shared anchors (``hashes``) of every text."""

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, text, shared in _unpacked(batches):
            passages, anchors = _passages(word_hashes(text), length)
            found = np.unique(passages[np.isin(anchors, shared)])
            yield _rows(pa.array([i], pa.int64()), [found])

    return texts.mapInArrow(extend, "hash long, id long")


def remove_repeats(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_removed and text, without every word that lies in
    ``length`` words in a row which a document with a smaller id has too. The words left are joined by
    single spaces.

    Words are what ASCII white space separates. All documents are compared as they came, also with
    passages that are removed elsewhere. A null text has no words. Rows that share an id don't repeat
    each other; rows without an id come last. Other columns are ignored. Passages are compared by
    64-bit hashes.
    """
    folder = new_folder(docs.sparkSession, "repeats")
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    shared = saved(_shared(_anchors(docs, length)), f"{folder}/anchors")
    copies = shared.where("hash % 2 != 0 and first < id").select("id", "hash")
    seeds = shared.where("hash % 2 = 0").join(copies.select("id").distinct().hint("merge"), "id", "left_anti")
    passages = saved(_extended(_with_lists(docs, _lists(seeds), "inner"), length), f"{folder}/passages")
    repeated = saved(_lists(_shared(passages).where("first < id").select("id", "hash").union(copies)), f"{folder}/repeated")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, text, held in _unpacked(batches):
            tokens, hidden = text.split(), np.zeros(0, bool)
            if len(held):
                words = word_hashes(text)
                starts = np.flatnonzero(np.isin(_passages(words, length)[0], held))
                edge = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
                hidden = np.cumsum(edge)[:-1] > 0
                if _whole(words) in held:
                    hidden[:] = True
            left = [t for t, gone in zip(tokens, hidden) if not gone] if len(hidden) else tokens
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if i == _LAST else i], pa.int64()), pa.array([len(tokens)], pa.int64()),
                 pa.array([len(tokens) - len(left)], pa.int64()), pa.array([b" ".join(left).decode()], pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return _with_lists(docs, repeated, "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
