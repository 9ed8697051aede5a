"""Review cleaning: sampling, study-area filter, statistics, imputation, rating
repair and scaling, de-duplication, quarantine and field audits.

The cleaning job reads the facts twice. The first pass computes one small grouped
aggregate per (career, nationality) that carries both the income sums and the
valid-rating extremes and sums; the global rating statistics and the per-career ones
are folded from that table. The second pass joins the saved small tables back by
broadcast, so fact rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.functions.sampling import keep_row
from fjord.operators.joins import broadcast_if_small, null_safe_on
from fjord.sources.reviews import CLEAN_COLUMNS, PARSED_FIELDS, parse_field
from fjord.sources.tables import REVIEW_FIELDS

# Study area, in decimal degrees; bounds are inclusive.
LON_MIN, LON_MAX = 8.1461259, 11.1993265
LAT_MIN, LAT_MAX = 56.5824856, 57.750511
# Ratings are valid in this closed range.
RATING_MIN, RATING_MAX = 0.0, 100.0

SAMPLE_SEED = 42
SAMPLE_RATE = 0.2


def career_stratum(raw_career: Column) -> Column:
    return F.lower(raw_career)


def sample_mask(seed: int = SAMPLE_SEED, rate: float = SAMPLE_RATE,
                rates: dict | None = None) -> Column:
    """True for raw records kept by the per-career sample (md5 of '<seed>:review_id')."""
    return keep_row(F.col("review_id"), career_stratum(F.col("user_career")), seed, rates, rate)


def stratified_sample(raw: DataFrame, seed: int = SAMPLE_SEED, rate: float = SAMPLE_RATE,
                      rates: dict | None = None) -> DataFrame:
    """Raw records kept by the repeatable per-career sample, unchanged."""
    if rates is None and rate >= 1.0:
        return raw
    return raw.filter(sample_mask(seed, rate, rates))


def career_sample_counts(raw: DataFrame, seed: int = SAMPLE_SEED,
                         rate: float = SAMPLE_RATE) -> DataFrame:
    """Records and sampled records per lower-cased career (NULL is its own group)."""
    return (
        raw.select(career_stratum(F.col("user_career")).alias("career"),
                   sample_mask(seed, rate).alias("kept"))
        .groupBy("career")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("kept").alias("sampled"))
    )


def in_study_area(df: DataFrame) -> DataFrame:
    """Rows whose parsed coordinates lie inside the study area (NULL is outside)."""
    return df.filter(F.col("longitude").between(LON_MIN, LON_MAX)
                     & F.col("latitude").between(LAT_MIN, LAT_MAX))


def valid_rating(col: str = "rating") -> Column:
    return F.col(col).between(RATING_MIN, RATING_MAX)


def group_partials(kept: DataFrame) -> DataFrame:
    """One row per (career, nationality) with income sums and valid-rating partials.

    This is the single aggregate pass of the cleaning job; everything else it needs is
    folded from this small table.
    """
    rating = F.when(valid_rating(), F.col("rating"))
    return (
        kept.groupBy(F.col("user_career").alias("career"),
                     F.col("user_nationality").alias("nationality"))
        .agg(
            F.sum("user_income").alias("income_sum"),
            F.count("user_income").alias("known_incomes"),
            F.count(F.lit(1)).alias("rows"),
            F.max(rating).alias("rating_max"),
            F.min(rating).alias("rating_min"),
            F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("valid_ratings"),
        )
    )


def income_means(partials: DataFrame) -> DataFrame:
    """Mean known income per (career, nationality)."""
    return partials.select(
        "career", "nationality",
        F.try_divide(F.col("income_sum"), F.col("known_incomes")).alias("mean_income"),
        "known_incomes", "rows",
    )


def _rating_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(
        F.max("rating_max").alias("max_rating"),
        F.min("rating_min").alias("min_rating"),
        F.try_divide(F.sum("rating_sum"), F.sum("valid_ratings")).alias("mean_rating"),
        F.coalesce(F.sum("valid_ratings"), F.lit(0)).cast("bigint").alias("valid_ratings"),
    )


def rating_stats(partials: DataFrame) -> DataFrame:
    """One row: max, min and mean of valid ratings, and their count."""
    return _rating_stats(partials, [])


def career_rating_stats(partials: DataFrame) -> DataFrame:
    """Valid-rating max, min, mean and count per career."""
    return _rating_stats(partials, ["career"])


def valid_range_stats(kept: DataFrame) -> DataFrame:
    """Max, min and mean of valid ratings (and their count) of in-area rows."""
    rating = F.when(valid_rating(), F.col("rating"))
    return kept.agg(F.max(rating).alias("max_rating"), F.min(rating).alias("min_rating"),
                    F.avg(rating).alias("mean_rating"), F.count(rating).alias("valid_ratings"))


def impute_income(kept: DataFrame, means: DataFrame) -> DataFrame:
    """Fill a NULL income with its (career, nationality) mean; NULL keys match."""
    m = broadcast_if_small(means.select("career", "nationality", "mean_income"))
    joined = kept.join(m, null_safe_on(kept, m, [("user_career", "career"),
                                                 ("user_nationality", "nationality")]), "left")
    return joined.withColumn("user_income", F.coalesce(F.col("user_income"), F.col("mean_income"))) \
                 .drop("career", "nationality", "mean_income")


def repair_and_scale(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace NULL or out-of-range ratings with the mean, then min-max scale.

    ``stats`` is the one-row statistics table, broadcast to every task."""
    s = F.broadcast(stats.select("max_rating", "min_rating", "mean_rating").limit(1))
    return _repair(df.crossJoin(s))


def repair_and_scale_per_career(df: DataFrame, career_stats: DataFrame) -> DataFrame:
    """As :func:`repair_and_scale` with each career's own statistics."""
    s = broadcast_if_small(career_stats.select(F.col("career").alias("stats_career"),
                                               "max_rating", "min_rating", "mean_rating"))
    joined = df.join(s, df["user_career"].eqNullSafe(s["stats_career"]), "left")
    return _repair(joined).drop("stats_career")


def _repair(df: DataFrame) -> DataFrame:
    repaired = F.when(valid_rating(), F.col("rating")).otherwise(F.col("mean_rating"))
    span = F.col("max_rating") - F.col("min_rating")
    scaled = F.when(span != F.lit(0.0),
                    F.try_divide(repaired - F.col("min_rating"), span))
    return df.withColumn("rating", scaled).drop("max_rating", "min_rating", "mean_rating")


def clean(kept: DataFrame, means: DataFrame, stats: DataFrame,
          per_career: bool = False) -> DataFrame:
    """Impute incomes and repair and scale ratings of in-area parsed rows."""
    imputed = impute_income(kept, means)
    fixed = repair_and_scale_per_career(imputed, stats) if per_career else repair_and_scale(imputed, stats)
    return fixed.select(*CLEAN_COLUMNS)


def dedupe_latest(raw: DataFrame) -> DataFrame:
    """The latest delivered version of each review_id: greatest received_at, then
    greatest record_id. Rows with a NULL review_id are dropped."""
    payload = [c for c in raw.columns if c not in ("review_id", "received_at", "record_id")]
    latest = (
        raw.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.max(F.struct("received_at", "record_id", *payload)).alias("v"))
    )
    return latest.select("review_id", "v.record_id", "v.received_at", *[f"v.{c}" for c in payload])


def quarantine(raw: DataFrame) -> DataFrame:
    """Records cleaning cannot place, with the reason: 'short' when any review field
    is NULL, else 'coordinates' when longitude or latitude does not parse."""
    short = F.lit(False)
    for name in REVIEW_FIELDS:
        short = short | F.col(name).isNull()
    bad_coords = (parse_field("longitude", F.col("longitude")).isNull()
                  | parse_field("latitude", F.col("latitude")).isNull())
    reason = F.when(short, F.lit("short")).when(bad_coords, F.lit("coordinates"))
    return raw.select("record_id", "review_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def field_audit(raw: DataFrame) -> DataFrame:
    """For each parsed field: records with raw text present, and those whose text
    does not parse. One scan with partial aggregation, then an unpivot of 8 rows."""
    aggs = []
    for name in PARSED_FIELDS:
        present = F.col(name).isNotNull()
        aggs.append(F.count_if(present).alias(f"{name}__present"))
        aggs.append(F.count_if(present & parse_field(name, F.col(name)).isNull()).alias(f"{name}__unparsed"))
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}__present").alias("present"),
                 F.col(f"{name}__unparsed").alias("unparsed"))
        for name in PARSED_FIELDS
    ])
    return wide.select(F.inline(rows))
