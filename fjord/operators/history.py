"""Versions of records that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(records: DataFrame, key: str, at: str, record_id: str) -> DataFrame:
    """Every version of every ``key``: its fields as delivered, version (from 1), ``record_id`` of the
    delivery that brought it, valid_from (that one's ``at``), valid_to (the next version's, NULL for the
    last) and deliveries.

    Deliveries are taken in order of ``at``, then ``record_id``. One that differs from the one just
    before it in any other column starts a version, also when it returns to earlier values; NULL equals
    NULL. All steps use one shuffle by ``key``."""
    payload = [c for c in records.columns if c not in (key, at, record_id)]
    in_order = Window.partitionBy(key).orderBy(at, record_id)
    fields = F.struct(*payload)
    number = F.row_number().over(in_order)
    placed = records.select("*", number.alias("_number"), (fields.eqNullSafe(F.lag(fields).over(in_order))).alias("_same"),
                            F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_all"))
    starts = placed.where((F.col("_number") == 1) | ~F.col("_same"))
    following = F.coalesce(F.lead("_number").over(in_order), F.col("_all") + 1)
    return starts.select(
        key, F.row_number().over(in_order).alias("version"), record_id, F.col(at).alias("valid_from"),
        F.lead(at).over(in_order).alias("valid_to"), (following - F.col("_number")).cast("bigint").alias("deliveries"), *payload)


def monthly_ratings(reviews: DataFrame, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """(month, valid_ratings, mean_rating, min_rating, max_rating) of parsed reviews, by the month of
    review_date; reviews without a date are a group of their own. Ratings outside [low, high] don't
    count."""
    rating = F.when(F.col("rating").between(low, high), F.col("rating"))
    return (reviews.groupBy(F.trunc("review_date", "month").alias("month"))
            .agg(F.count(rating).alias("valid_ratings"), F.avg(rating).alias("mean_rating"),
                 F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating")))
