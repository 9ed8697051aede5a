"""Token ids of a corpus in files that give access to any single token.

A token file is a Parquet table of segments. Each segment holds the ids of consecutive
documents as directly addressable codes (``token_codes``), with the documents' ids and
lengths. Segments follow each other in ascending document id, so the corpus is one long
row of tokens. Rows are written by Spark alone: a lost task is run again and replaces
its files as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjord.llm import token_codes
from fjord.llm.frames import text_slices
from fjord.llm.tokenizing import encoder

SEGMENT_SCHEMA = ("part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
                  "levels array<struct<chunks: binary, more: binary, before: binary>>")
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("before", pa.binary())]))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write the token files to ``path``.

    Every row becomes one document: a null or empty text holds ``end_id`` alone, rows that
    repeat an id follow each other ordered by text, and null ids come first. Other columns
    are ignored. ``tokenizer_path`` must exist on every machine.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids, starts = encode(rows.column(1))
            ids = np.insert(ids, starts[1:], end_id)
            levels = [level._asdict() for level in token_codes.encode(ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first]), pa.array([len(ids)]),
                 pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(starts) + 1], pa.list_(pa.int64())), pa.array([levels], _LEVELS)],
                names=["part", "first", "n_ids", "doc_ids", "lengths", "levels"])
            first += len(ids)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, SEGMENT_SCHEMA)
     .write.option("compression", "none").parquet(path))


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of ids in the corpus before each one.

    The running sum goes over one row for each task that wrote files.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    return (files.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("part_start") + F.col("first")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and
    ids, its token ids as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, levels = (batch.column(i)[row] for i in range(4))
                ids = token_codes.decode([token_codes.Level(**x) for x in levels.as_py()])
                ends = np.cumsum(lengths.values.to_numpy())
                begins = ends - lengths.values.to_numpy()
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends),
                    [None, pa.py_buffer(np.append(begins, ends[-1:]) * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + start.as_py()), lengths.values,
                     binary.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (_segments(spark, path).select("start", "doc_ids", "lengths", "levels")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def read_tokens(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """The token ids at the given places of the corpus: position, id. Only segments that
    hold one of them are read, and no segment is decoded. Places past the end are left out."""
    wanted = np.unique(np.asarray(positions, np.int64))

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n, levels = (batch.column(i)[row].as_py() for i in range(3))
                here = wanted[np.searchsorted(wanted, start):np.searchsorted(wanted, start + n)]
                ids = token_codes.lookup([token_codes.Level(**x) for x in levels], here - start)
                yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(ids.astype(np.int64))],
                                                 names=["position", "id"])

    held = F.exists(F.lit(wanted.tolist()).cast("array<long>"),
                    lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_ids")))
    return (_segments(spark, path).where(held).select("start", "n_ids", "levels")
            .mapInArrow(tokens, "position long, id long"))
