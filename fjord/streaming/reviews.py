"""Structured Streaming jobs over review records arriving as Parquet files.

Both jobs keep their progress in a checkpoint folder, so a restart continues from the
first unprocessed file and no record is lost or repeated:

* ingest parses every arriving record and appends it to a typed table through the
  file sink, whose commit log makes each micro-batch appear exactly once;
* rating statistics keep max, min, sum and count of valid in-area ratings in the
  streaming aggregation state, and after each micro-batch save the current row as
  a new numbered step of a statistics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjord.operators.cleaning import in_study_area, valid_rating
from fjord.sources import models
from fjord.sources.reviews import parse_reviews
from fjord.sources.tables import SCHEMAS


def review_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw review records arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["review_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append parsed records to the Parquet table at ``table_dir``."""
    writer = (parse_reviews(stream).writeStream.format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rating_totals(stream: DataFrame) -> DataFrame:
    """Running max, min, sum and count of valid ratings inside the study area."""
    counted = in_study_area(parse_reviews(stream)).filter(valid_rating())
    return counted.agg(F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"),
                       F.sum("rating").alias("rating_sum"), F.count("rating").alias("valid_ratings"))


def stats_row(totals: DataFrame) -> DataFrame:
    return totals.select(
        "max_rating", "min_rating",
        F.try_divide(F.col("rating_sum"), F.col("valid_ratings")).alias("mean_rating"),
        F.coalesce(F.col("valid_ratings"), F.lit(0)).cast("bigint").alias("valid_ratings"))


def start_rating_stats(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the statistics row up to date; each micro-batch saves step ``batch_id``."""

    def save(batch: DataFrame, batch_id: int) -> None:
        models.save_step(stats_row(batch), table_dir, "batch", batch_id)

    writer = (rating_totals(stream).writeStream.outputMode("complete").foreachBatch(save)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The statistics row saved by the latest completed micro-batch."""
    last = models.last_step(spark, table_dir, "batch")
    if last is None:
        return spark.createDataFrame([], "max_rating double, min_rating double, mean_rating double, valid_ratings bigint")
    return models.load_step(spark, table_dir, "batch", last)
