"""Review-record jobs: parsing, sampling, statistics and the cleaning job.

The cleaning job is two passes over the raw records. Pass one samples, parses and
area-filters the records and folds them into one row per (career, nationality)
(income sums and valid-rating partials), which is saved. The rating statistics and
the income means are saved tables derived from it. Pass two repeats the narrow scan,
joins both small tables by broadcast, and writes the cleaned rows as Parquet and as
pipe-delimited text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjord.operators import cleaning as C
from fjord.operators.history import monthly_ratings, version_history
from fjord.operators.neighbours import estimate_missing_ratings as estimates
from fjord.operators.reviewers import reviewer_profiles as profiles
from fjord.session import run_dir
from fjord.sources.reviews import parse_reviews, review_lines, write_review_lines
from fjord.sources.tables import load


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "review_records")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def kept_reviews(raw: DataFrame, rate: float = C.SAMPLE_RATE, seed: int = C.SAMPLE_SEED) -> DataFrame:
    """Sampled, parsed, in-area review rows."""
    return C.in_study_area(parse_reviews(C.stratified_sample(raw, seed=seed, rate=rate)))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw review record with its fields parsed into types."""
    return parse_reviews(raw_reviews(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable per-career sample at rate 0.2 (seed 42), saved as a table."""
    out = run_dir(spark, "stratified_sample")
    return _save(C.stratified_sample(raw_reviews(spark, data_dir)), f"{out}/sample")


def career_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and sampled records per lower-cased career."""
    return C.career_sample_counts(raw_reviews(spark, data_dir))


def _partials(spark: SparkSession, data_dir: str, out: str, rate: float = C.SAMPLE_RATE) -> DataFrame:
    kept = kept_reviews(raw_reviews(spark, data_dir), rate=rate)
    return _save(C.group_partials(kept), f"{out}/group_partials")


def valid_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-rating max, min, mean and count of sampled in-area reviews, saved as a
    one-row table."""
    out = run_dir(spark, "valid_range_stats")
    return _save(C.rating_stats(_partials(spark, data_dir, out)), f"{out}/rating_stats")


def group_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known income per (career, nationality), saved for imputation."""
    out = run_dir(spark, "group_mean_income")
    return _save(C.income_means(_partials(spark, data_dir, out)), f"{out}/income_means")


def career_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-rating max, min, mean and count per career of sampled in-area reviews."""
    out = run_dir(spark, "career_rating_stats")
    return C.career_rating_stats(_partials(spark, data_dir, out))


def run_cleaning(spark: SparkSession, raw: DataFrame, out: str, rate: float = C.SAMPLE_RATE,
                 seed: int = C.SAMPLE_SEED, per_career: bool = False) -> DataFrame:
    """The cleaning job over ``raw``; saves statistics, income means, the cleaned table
    and its text lines below ``out`` and returns the cleaned table."""
    partials = _save(C.group_partials(kept_reviews(raw, rate=rate, seed=seed)),
                     f"{out}/group_partials")
    means = _save(C.income_means(partials), f"{out}/income_means")
    stats = (_save(C.career_rating_stats(partials), f"{out}/career_rating_stats") if per_career
             else _save(C.rating_stats(partials), f"{out}/rating_stats"))
    cleaned = C.clean(kept_reviews(raw, rate=rate, seed=seed), means, stats, per_career=per_career)
    table = _save(cleaned, f"{out}/clean")
    write_review_lines(review_lines(table), f"{out}/lines")
    return table


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: sample, parse, area-filter, impute incomes by group, repair
    out-of-range ratings and scale them to [0, 1]."""
    return run_cleaning(spark, raw_reviews(spark, data_dir), run_dir(spark, "clean_reviews"))


def clean_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with sampling switched off."""
    return run_cleaning(spark, raw_reviews(spark, data_dir), run_dir(spark, "clean_all_reviews"),
                        rate=1.0)


def clean_reviews_per_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with rating repair and scaling per career."""
    return run_cleaning(spark, raw_reviews(spark, data_dir),
                        run_dir(spark, "clean_reviews_per_career"), per_career=True)


def write_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job's pipe-delimited output lines, written as text."""
    out = run_dir(spark, "write_reviews")
    table = run_cleaning(spark, raw_reviews(spark, data_dir), out)
    return review_lines(table)


def dedupe_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every review."""
    return C.dedupe_latest(raw_reviews(spark, data_dir))


def quarantine_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are cut short or lack readable coordinates, with the reason,
    saved as their own table."""
    out = run_dir(spark, "quarantine_review_records")
    return _save(C.quarantine(raw_reviews(spark, data_dir)), f"{out}/quarantine")


def review_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed field: records with text present and records whose text fails."""
    return C.field_audit(raw_reviews(spark, data_dir))


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review over time, saved as a table, so that ratings can be read as they
    stood on any day."""
    out = run_dir(spark, "review_history")
    return _save(version_history(raw_reviews(spark, data_dir), "review_id", "received_at", "record_id"), f"{out}/history")


def review_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how the study area's reviews were rated."""
    return monthly_ratings(C.in_study_area(read_reviews(spark, data_dir)))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of reviewers, saved: latest known personal data, activity and mean rating, from the
    latest version of every review."""
    out = run_dir(spark, "reviewer_profiles")
    return _save(profiles(parse_reviews(dedupe_review_records(spark, data_dir))), f"{out}/reviewers")


def estimate_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each review of the study area without a valid rating, the mean rating of the 10 nearest reviews
    that have one, rather than one mean for the whole area."""
    latest = parse_reviews(dedupe_review_records(spark, data_dir))
    return estimates(C.in_study_area(latest), run_dir(spark, "estimate_missing_ratings"))
