"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fjord.session import work_root

# Text that one step of a worker holds at a time.
SLICE_BYTES = 4 << 20


def new_folder(spark: SparkSession, job: str) -> str:
    """An unused path in the shared work folder; Spark's writers make the folder."""
    return f"{work_root(spark)}/fjord/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: int = 1,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes, one row at least."""
    for batch in batches:
        first = 0
        while first < batch.num_rows:
            rows = max(1, min(batch.num_rows - first,
                              limit * (batch.num_rows - first) // max(1, _size(batch, first, column))))
            while rows > 1 and _size(batch, first, column, rows) > 2 * limit:
                rows //= 2
            yield batch.slice(first, rows)
            first += rows


def _size(batch: pa.RecordBatch, first: int, column: int, rows: int | None = None) -> int:
    return batch.column(column).slice(first, rows).nbytes


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text as binary) with compressed texts and their ``size``, to be sent between
    machines."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for rows in text_slices(batches):
            texts = rows.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], names=["id", "size", "text"])

    return docs.select("id", "text").mapInArrow(pack, "id long, size long, text binary")


def unpacked(text: bytes, size: int) -> bytes:
    """A text of ``packed_texts``."""
    return pa.Codec("zstd").decompress(text, size, asbytes=True)
