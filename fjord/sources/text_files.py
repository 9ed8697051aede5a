"""Text files whose lines are known by their place, and files named after what they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjord.operators.joins import broadcast_if_small
from fjord.session import run_dir


def owner_id(path: Column) -> Column:
    """The number that a file is named after, as 107 in ``.../107.edges``; NULL without one."""
    return F.nullif(F.regexp_extract(path, r"([0-9]+)(?:\.[^/]*)?$", 1), F.lit("")).try_cast("bigint")


def numbered_lines(spark: SparkSession, path: str, each_file: bool = False) -> DataFrame:
    """(file, line_number, line) for every line of the text at ``path``, counted from 0.

    ``path`` is a file, or a folder of part files, which are counted through in the order of their
    names, shorter names first; with ``each_file`` every file starts at 0. Files are read in as many
    splits as Spark likes. The lines are saved once with their place in their split, then each split
    is given the number of lines before it, so no task reads more than its share.
    """
    saved = f"{run_dir(spark, 'numbered_lines')}/lines"
    (spark.read.text(path)
     .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(saved))
    lines = spark.read.parquet(saved)
    # one row per split of the input
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    order = (Window.partitionBy("file").orderBy("split") if each_file
             else Window.orderBy(F.length("file"), "file", "split"))
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("file", "split", (before - F.col("first")).alias("shift"))
    return (lines.join(broadcast_if_small(splits), ["file", "split"])
            .select("file", (F.col("place") + F.col("shift")).alias("line_number"), "line"))
