"""Upserting review records, day by day, into a table keyed by review_id.

The table is a folder of changes: each batch (``days_per_batch`` UTC days of
``received_at``) commits the latest record of every review that it touches, in a folder of
its own. Reading the table takes, per review_id, the record with the greatest
(received_at, record_id) over all commits. So applying a batch again changes nothing, and
records that reach a committed batch later are added to its folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.sources import models
from fjord.sources.reviews import parse_reviews

MICROS_PER_DAY = 86_400_000_000
# Batches that are merged at the same time; one alone is often too small to fill a cluster.
PARALLEL_BATCHES = 8


def utc_day(ts_col: str = "received_at"):
    """Days since 1970-01-01 in UTC, independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def latest(parsed: DataFrame) -> DataFrame:
    """Per review_id, the row with the greatest (received_at, record_id)."""
    payload = [c for c in parsed.columns if c not in ("review_id", "received_at", "record_id")]
    best = parsed.groupBy("review_id").agg(F.max(F.struct("received_at", "record_id", *payload)).alias("v"))
    return best.select("review_id", "v.record_id", "v.received_at", *[f"v.{c}" for c in payload])


def stage(records: DataFrame, staging_dir: str, days_per_batch: int = 1,
          committed: DataFrame | None = None) -> list[int]:
    """Write the records that ``committed`` lacks, one folder a batch; returns the batches'
    numbers. A record counts as committed if its batch holds it or a later one of its review.
    A large batch is spread over several tasks and files."""
    batch, version = F.floor(utc_day() / F.lit(days_per_batch)).cast("bigint"), F.struct("received_at", "record_id")
    numbered = records.withColumn("batch", batch)
    numbered = numbered.where(F.col("review_id").isNotNull() & F.col("batch").isNotNull())
    if committed is not None:
        held = committed.groupBy("review_id", batch.alias("batch")).agg(F.max(version).alias("held"))
        numbered = (numbered.join(held, ["review_id", "batch"], "left")
                    .where(F.col("held").isNull() | (version > F.col("held"))).select(*numbered.columns))
    (numbered.repartitionByRange("received_at", "record_id").sortWithinPartitions("batch")
     .write.partitionBy("batch").parquet(staging_dir))
    staged = records.sparkSession.read.schema(numbered.schema).parquet(staging_dir)
    return [r[0] for r in staged.select("batch").distinct().orderBy("batch").collect()]


def apply_batch(parsed: DataFrame, table_dir: str, batch: int) -> None:
    """Commit the parsed records of one batch to the table, beside those it holds already."""
    latest(parsed).write.mode("append").parquet(models.step_path(table_dir, "batch", batch))


def apply_batches(records: DataFrame, staging_dir: str, table_dir: str, days_per_batch: int = 1,
                  at_most: int | None = None) -> None:
    """Merge the batches of ``records`` that are new to ``table_dir`` or have gained records,
    oldest first; ``at_most`` so many in this call. Records are parsed once and staged in ``staging_dir``."""
    spark, parsed = records.sparkSession, parse_reviews(records)
    schema = parsed.schema
    waiting = stage(parsed, staging_dir, days_per_batch, _commits(records, table_dir))

    def apply(batch: int) -> None:
        staged = spark.read.schema(schema).parquet(models.step_path(staging_dir, "batch", batch))
        apply_batch(staged, table_dir, batch)

    with ThreadPoolExecutor(PARALLEL_BATCHES) as pool:
        list(pool.map(apply, waiting[:at_most]))


def _commits(records: DataFrame, table_dir: str) -> DataFrame | None:
    """The rows of all commits; None before the first one."""
    spark = records.sparkSession
    commits = [models.step_path(table_dir, "batch", b) for b in models.saved_steps(spark, table_dir, "batch")]
    return spark.read.schema(latest(parse_reviews(records)).schema).parquet(*commits) if commits else None


def current_table(records: DataFrame, table_dir: str) -> DataFrame:
    """The keyed table with every committed batch applied. ``records`` gives the columns."""
    commits = _commits(records, table_dir)
    if commits is None:
        return records.sparkSession.createDataFrame([], latest(parse_reviews(records)).schema)
    return latest(commits)
