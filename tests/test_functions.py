"""Scalar parsing and formatting rules on small made-up values, including odd ones."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from fjord.functions.dates import parse_review_date
from fjord.functions.formatting import fixed_decimals
from fjord.functions.numbers import parse_decimal
from fjord.functions.sampling import unit_hash
from fjord.functions.units import parse_celsius
from fjord.sources.reviews import parse_reviews
from fjord.sources.tables import SCHEMAS


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decimals(spark):
    values = [" 9.5", "9,5", "NaN", "1e400", "?", "", "n.a.", "-3", "+2.5e1", "1.2.3", None, "\t7 "]
    assert _eval(spark, values, parse_decimal) == [9.5, None, None, None, None, None, None, -3.0,
                                                   25.0, None, None, 7.0]


def test_dates(spark):
    values = ["2018-03-05", "March 5,2018", "2018/3/5", "july 14, 1985", " 2018-03-05 ",
              "2019-02-30", "13/13/2019", "Smarch 3,2019", "n/a", "", "Mar 5,2018", "18-03-05", None]
    d = datetime.date
    assert _eval(spark, values, parse_review_date) == [
        d(2018, 3, 5), d(2018, 3, 5), d(2018, 3, 5), d(1985, 7, 14), d(2018, 3, 5),
        None, None, None, None, None, None, None, None]


def test_dates_with_spaces_and_mixed_separators(spark):
    values = ["2020 - 1 -\t2", "2020 / 1/2", "2020-1/2", "MAY  3 , 2020", "May\t3,2020", "May3,2020", "20 20-1-2",
              "2020-02-29 10:00", "2020-2-29\n", "2021/2/29", "February 29,2021", "1582-10-10", "2020-001-02"]
    d = datetime.date
    assert _eval(spark, values, parse_review_date) == [
        d(2020, 1, 2), d(2020, 1, 2), None, d(2020, 5, 3), None, None, None,
        None, d(2020, 2, 29), None, None, d(1582, 10, 10), None]


def test_temperatures(spark):
    values = ["20.5℃", "50.9℉", "-4.0℉", "warm", "1.0°C", " 33.8°F ", "5 ℃", "℃", None, "?"]
    assert _eval(spark, values, parse_celsius) == [20.5, 10.5, -20.0, None, 1.0, 1.0, None, None, None, None]


def test_temperatures_with_odd_units(spark):
    values = ["1℃℃", "1°CF", "1C", "1°", "1e400℃", "1e1°C", "5\n°C", ".5℃\t", "9,5℃", "1f℃", "5° C", "1°c"]
    assert _eval(spark, values, parse_celsius) == [None, None, None, None, None, 10.0, 5.0, 0.5, None, None, None, None]


def test_parsing_of_reviews_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([], SCHEMAS["review_records"]).write.parquet(f"{tmp_path}/records")
    records = spark.read.schema(SCHEMAS["review_records"]).parquet(f"{tmp_path}/records")
    parse_reviews(records).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_fixed_decimals_round_exact_value(spark):
    cases = [(1.005, 2, "1.00"), (0.125, 2, "0.13"), (2.5, 0, "3"), (-2.5, 0, "-3"),
             (9.7011388, 6, "9.701139"), (-0.0, 1, "-0.0"), (0.0, 6, "0.000000"),
             (1234.5, 0, "1235"), (-0.04, 1, "-0.0"), (20.77, 6, "20.770000")]
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(cases)], "i int, v double")
    for i, (v, digits, expected) in enumerate(cases):
        got = df.filter(F.col("i") == i).select(fixed_decimals(F.col("v"), digits)).first()[0]
        assert got == expected, (v, digits, got)
    assert df.limit(1).select(fixed_decimals(F.lit(None).cast("double"), 2)).first()[0] is None


def test_sampling_hash_matches_md5_rule(spark):
    got = spark.range(1).select((unit_hash(F.lit("7"), 42) * F.lit(4294967296.0)).cast("bigint")).first()[0]
    assert got == 1409445407


def test_fixed_decimals_of_large_numbers(spark):
    rows = spark.createDataFrame([(1e13,), (1e300,), (-1e19,), (2.5,)], "x double")
    got = [r[0] for r in rows.select(fixed_decimals(F.col("x"), 8)).collect()]
    assert got == ["1" + "0" * 13 + "." + "0" * 8, "1" + "0" * 300 + "." + "0" * 8,
                   "-1" + "0" * 19 + "." + "0" * 8, "2.50000000"]
