"""Best-fit packing of documents into training sequences of fixed length.

Only how many pieces there are of each length decides where pieces go, and there are at
most ``capacity`` lengths. So Spark counts them, the plan is made from the counts, and
every piece finds its place from its length and its number among pieces of that length.

The plan matches large pieces first: at most two pieces longer than a third of a sequence
fit into one. From the longest down, each joins the fullest sequence that it fits, else
opens a new one. Shorter pieces then fill the remaining gaps, the tightest gap first.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.llm.frames import new_folder, saved, text_slices
from fjord.llm.tokenizing import encoder


# Tasks among which pieces of the same part and length are dealt.
DEALT = 32


class Run(NamedTuple):
    """Pieces ``first`` and following of ``length`` go into sequences ``sequence`` and
    following, ``each`` of them to a sequence, from place ``offset`` on."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


class _Sequences:
    """Open sequences as runs of equally filled ones, found by their gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.made = 0

    def add(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not self.open[gap]:
                bisect.insort(self.gaps, gap)
            self.open[gap].append((sequence, count))

    def tightest(self, length: int, wanted: int) -> tuple[int, int, int]:
        """Take the fullest run that has room for ``length``, or ``wanted`` pieces' new ones."""
        at = bisect.bisect_left(self.gaps, length)
        if at == len(self.gaps):
            count = -(-wanted // (self.capacity // length))
            self.made += count
            return self.capacity, self.made - count, count
        gap = self.gaps[at]
        sequence, count = self.open[gap].pop()
        if not self.open[gap]:
            self.gaps.pop(at)
        return gap, sequence, count


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, in runs. Their number depends on
    ``capacity`` alone, not on how many pieces there are."""
    sequences, runs = _Sequences(capacity), []

    def place(length: int) -> None:
        done, total = 0, counts[length]
        while done < total:
            gap, sequence, count = sequences.tightest(length, total - done)
            each = gap // length
            full, rest = divmod(min(total - done, each * count), each)
            runs.append(Run(length, done, sequence, each, capacity - gap))
            sequences.add(gap - each * length, sequence, full)
            if rest:
                sequences.add(gap - rest * length, sequence + full, 1)
            sequences.add(gap, sequence + full + (rest > 0), count - full - (rest > 0))
            done += full * each + rest

    # From the longest down: a piece of over a third finds a sequence with one like it at
    # most, which is the greedy matching; by the time of the shorter ones, those all lie.
    for length in sorted((n for n, c in counts.items() if c and n), reverse=True):
        place(length)
    return runs


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs``, add ``end_id`` to each document, and cut those longer than
    ``capacity``: part, doc_id, piece (from 0), start, length, nth (the piece's number among
    those of its length in its part), ids (little-endian unsigned integers of ``width``
    bytes, 2 where all ids fit)."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for rows in text_slices(batches):
            ids, starts = encode(rows.column(1))
            ids = np.insert(ids, starts[1:], end_id)
            totals = np.diff(starts) + 1
            number = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            length = np.minimum(capacity, totals[row] - piece * capacity)
            order = np.argsort(length, kind="stable")
            same = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(same, same) + seen[same]
            seen += np.bincount(length, minlength=capacity + 1)
            width = 2 if ids.max(initial=0) < 1 << 16 else 4
            cuts = np.append(0, np.cumsum(length)) * width
            data = pa.BinaryArray.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)),
                                        pa.py_buffer(ids.astype(f"<u{width}"))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), part, np.int32)), rows.column(0).take(pa.array(row)),
                 pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length),
                 pa.array(nth), pa.array(np.full(len(row), width, np.int32)), data],
                names=["part", "doc_id", "piece", "start", "length", "nth", "width", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(pieces, "part int, doc_id long, piece int, start long, length long, "
                                "nth long, width int, ids binary"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every text of ``docs`` into as few sequences of at most ``capacity`` tokens as
    best fit finds. One row per piece: doc_id, piece, start (the document's tokens before
    it), length, sequence_id, offset (its place there, without gaps), and ids, its tokens as
    little-endian unsigned 32-bit integers.

    Every row is packed: a null or empty text is its end token, repeated and null ids are
    kept as they are, other columns are ignored. The pieces are saved once in the shared
    folder, so a lost task never renumbers them. ``tokenizer_path`` must exist on every
    machine.
    """
    spark = docs.sparkSession
    pieces = saved(cut_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col),
                   new_folder(spark, "pieces"))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(runs)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        # numbers within a length made comparable across lengths
        span = int(runs[:, 1].max(initial=0)) + 1
        keys = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            doc_id, piece, start, length, number, width, ids = batch.columns
            size, number = length.to_numpy(), number.to_numpy()
            run = np.searchsorted(keys, size * span + np.minimum(number, span - 1), "right") - 1
            _, first, sequence, each, offset = runs[run].T
            wide = [i if w == 4 else np.frombuffer(i, "<u2").astype("<u4").tobytes()
                    for w, i in zip(width.to_pylist(), ids.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [doc_id, piece, start, length, pa.array(sequence + (number - first) // each),
                 pa.array(offset + (number - first) % each * size), pa.array(wide, pa.binary())],
                names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    # whole pieces of one part can be very many, so they are dealt out
    by_part = by_part.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    return (pieces.withColumn("deal", F.pmod("nth", F.lit(DEALT)).cast("int")).join(by_part, ["part", "length", "deal"])
            .select("doc_id", "piece", "start", "length", (F.col("base") + F.col("nth")).alias("number"),
                    "width", "ids")
            .mapInArrow(places, "doc_id long, piece int, start long, length long, sequence_id long, "
                                "offset long, ids binary"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces as whole sequences: sequence_id, n_tokens, and ids, the tokens of
    its pieces one after another."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), in_order.alias("pieces"))
            .select("sequence_id", "n_tokens",
                    F.aggregate("pieces", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids")))
