"""The people who write reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL_FIELDS = ["user_birthday", "user_nationality", "user_career", "user_income"]


def reviewer_profiles(reviews: DataFrame, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """One row per user_id of parsed ``reviews``: number of reviews, first and last review_date, personal
    data, and number and mean of the ratings in [low, high].

    Each personal field comes from the user's latest record that has a value there, so a later NULL never
    erases a known one. Records without a user_id don't count. All is one grouped aggregate, combined
    before the shuffle, so a user with very many reviews is no burden."""
    rating = F.when(F.col("rating").between(low, high), F.col("rating"))
    arrival = F.struct("received_at", "record_id")
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), arrival)).alias(name) for name in PERSONAL_FIELDS]
    return reviews.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("review_date").alias("first_review"), F.max("review_date").alias("last_review"),
        *latest, F.count(rating).alias("valid_ratings"), F.avg(rating).alias("mean_rating"))
