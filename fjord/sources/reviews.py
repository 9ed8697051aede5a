"""Review records: parsing raw text fields into typed columns, and the job's
pipe-delimited output lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.functions.dates import parse_review_date
from fjord.functions.formatting import fixed_decimals
from fjord.functions.numbers import parse_decimal
from fjord.functions.units import parse_celsius
from fjord.sources.tables import REVIEW_FIELDS

NUMBER_FIELDS = ["longitude", "latitude", "altitude", "rating", "user_income"]
DATE_FIELDS = ["review_date", "user_birthday"]
PARSED_FIELDS = ["longitude", "latitude", "altitude", "review_date", "temperature",
                 "rating", "user_birthday", "user_income"]

CLEAN_COLUMNS = ["record_id", "review_id", "longitude", "latitude", "altitude", "review_date",
                 "temperature", "rating", "user_id", "user_birthday", "user_nationality",
                 "user_career", "user_income"]


def parse_field(name: str, raw: Column) -> Column:
    """The typed value of one raw review field."""
    if name in ("longitude", "latitude", "altitude", "rating"):
        return parse_decimal(raw)
    if name == "user_income":
        value = parse_decimal(raw)
        return F.when(value != F.lit(-1.0), value)  # -1 marks an unknown income
    if name in DATE_FIELDS:
        return parse_review_date(raw)
    if name == "temperature":
        return parse_celsius(raw)
    if name in ("user_nationality", "user_career"):
        return F.lower(raw)
    return raw


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Typed review rows: numbers, dates and temperatures parsed (unparseable text is
    NULL), nationality and career lower-cased. Columns other than the 12 review
    fields (record_id, received_at, ...) are kept in front.

    Spark turns all fields into one Java method, which the JVM only compiles up to 8000
    bytes; beyond that it interprets it, several times slower. Keep the expressions short."""
    extra = [c for c in raw.columns if c not in REVIEW_FIELDS]
    return raw.select(*extra, *[parse_field(n, F.col(n)).alias(n) for n in REVIEW_FIELDS])


def review_line(df: DataFrame) -> Column:
    """One output line per cleaned row: 12 fields joined by '|', coordinates with 6
    decimals, rating with 2, income with 0, ISO dates, temperature with 1 decimal and
    a '℃' suffix. A NULL field is an empty string."""
    temperature = F.concat(fixed_decimals(F.col("temperature"), 1), F.lit("℃"))
    parts = [
        F.col("review_id"),
        fixed_decimals(F.col("longitude"), 6),
        fixed_decimals(F.col("latitude"), 6),
        fixed_decimals(F.col("altitude"), 6),
        F.date_format(F.col("review_date"), "yyyy-MM-dd"),
        temperature,
        fixed_decimals(F.col("rating"), 2),
        F.col("user_id"),
        F.date_format(F.col("user_birthday"), "yyyy-MM-dd"),
        F.col("user_nationality"),
        F.col("user_career"),
        fixed_decimals(F.col("user_income"), 0),
    ]
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def review_lines(clean: DataFrame) -> DataFrame:
    """(record_id, line) for every cleaned row."""
    return clean.select("record_id", review_line(clean).alias("line"))


def write_review_lines(lines: DataFrame, path: str) -> None:
    """Write the lines as text files, replacing any earlier output at ``path``."""
    lines.select("line").write.mode("overwrite").text(path)


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews from pipe-delimited text at ``path``, as delivered or as
    :func:`write_review_lines` writes it: one row per line that isn't empty.

    The 12 fields have fixed places. Every '|' separates, and quotes and backslashes are ordinary
    characters, so lines are split as text rather than read as CSV. Fields missing at a line's end
    and empty ones are NULL; fields after the twelfth are ignored."""
    fields = F.split("value", r"\|", -1)
    raw = spark.read.text(path).where("value != ''").select(
        *[F.nullif(F.get(fields, i), F.lit("")).alias(name) for i, name in enumerate(REVIEW_FIELDS)])
    return parse_reviews(raw)
