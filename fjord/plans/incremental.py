"""Incremental review jobs: batch upserts into a keyed table, and the streaming
ingest and statistics jobs run over a folder where record files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjord.session import run_dir
from fjord.sources.tables import load
from fjord.streaming import merge as M
from fjord.streaming import reviews as S

# UTC days of received_at that one commit merges when a history of years is loaded; each
# commit is a Spark job. The merged table is the same for any number.
DAYS_PER_BATCH = 30


def merge_review_batches(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                         days_per_batch: int = DAYS_PER_BATCH, at_most: int | None = None) -> DataFrame:
    """Upsert the records in batches of whole UTC days of received_at, oldest first, into a
    table keyed by review_id holding each review's latest parsed version; returns the table.

    ``table_dir`` is where the table lives (by default a new folder). A later call with the
    same folder and ``days_per_batch`` goes on with the batches not committed yet, and adds
    records that committed ones have gained. ``at_most`` limits how many batches one call
    merges.
    """
    out = run_dir(spark, "merge_review_batches")
    records = load(spark, data_dir, "review_records")
    table_dir = table_dir or f"{out}/table"
    M.apply_batches(records, f"{out}/staging", table_dir, days_per_batch, at_most)
    return M.current_table(records, table_dir)


def ingest_arrivals(spark: SparkSession, landing_dir: str, out: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over the files now in ``landing_dir`` (resuming from the
    checkpoint below ``out``) and return the typed table."""
    query = S.start_ingest(S.review_stream(spark, landing_dir, max_files_per_trigger),
                           f"{out}/reviews", f"{out}/ingest_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/reviews")


def rating_stats_arrivals(spark: SparkSession, landing_dir: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the statistics stream over the files now in ``landing_dir`` (resuming from
    the checkpoint below ``out``) and return the current statistics row."""
    query = S.start_rating_stats(S.review_stream(spark, landing_dir, max_files_per_trigger),
                                 f"{out}/stats", f"{out}/stats_checkpoint")
    query.awaitTermination()
    return S.current_stats(spark, f"{out}/stats")
