"""Single-value cases of the column functions."""

import datetime

from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_mdy_date
from starmart.functions.keys import surrogate_key, unambiguous_key
from starmart.functions.money import exact, r2, r2_mean, total
from starmart.functions.numbers import parse_double_text, parse_integer_text


def _one(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_text(spark):
    values = ["1.9", "-1.9", ".5", "5.", "+5", " 7 ", "abc", "1e2", "3000000000", "", " ", None, "n/a", "1,5"]
    assert _one(spark, values, lambda c: parse_integer_text(c, "int")) == [
        1, -1, 0, 5, 5, 7, None, None, None, None, None, None, None, None
    ]
    assert _one(spark, ["3000000000", "-12.7"], lambda c: parse_integer_text(c, "bigint")) == [3000000000, -12]


def test_double_text(spark):
    values = ["1,5", "1e2", ".5", "5.", "-1.9", " 7 ", "", " ", None, "abc", "NaN", "Infinity", "2.5E-3"]
    assert _one(spark, values, parse_double_text) == [
        None, 100.0, 0.5, 5.0, -1.9, 7.0, None, None, None, None, None, None, 0.0025
    ]


def test_mdy_dates(spark):
    values = ["02/03/2021", "2/3/2021", "2/30/2021", "2021-02-03", "2/3/21", "2/3/2021 x", "13/1/2022", "", None, "1/1/0000", "002/3/2021", "2/29/2024"]
    d = datetime.date(2021, 2, 3)
    assert _one(spark, values, parse_mdy_date) == [
        d, d, None, None, None, None, None, None, None, None, None, datetime.date(2024, 2, 29)
    ]


def test_date_key(spark):
    df = spark.createDataFrame([(datetime.date(2021, 2, 3),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key(F.col("d"))).collect()] == [20210203, None]


def test_surrogate_key_skips_nulls_and_collides_like_the_published_format(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), (None, None, None), ("A", None, "b")], "x string, y string, z string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y", "z")).collect()]
    expected = "23360994fdaa608ee91c88e2901c2e83d5322dc145fafebe06e4d9036d5d1e28"
    assert keys[0] == keys[1] == expected
    assert keys[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert keys[3] != keys[0]


def test_unambiguous_key_separates_what_the_default_key_merges(spark):
    rows = [("a", None, "b"), ("a", "b", None), ("a", "", "b"), ("a||b", None, None), ("a", "|", "|b"), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    keys = [r[0] for r in df.select(unambiguous_key("x", "y", "z")).collect()]
    assert len(set(keys)) == len(rows)
    assert all(k is not None for k in keys)


def test_rounding_is_half_away_from_zero_on_exact_decimals(spark):
    assert _one(spark, [1.005, -1.005, 0.125, 2.675], lambda c: r2(exact(c)), "double") == [1.01, -1.01, 0.13, 2.68]


def test_mean_rounds_the_exact_quotient(spark):
    df = spark.createDataFrame([(20.0,), (30.01,), (None,)], "v double")
    row = df.agg(r2_mean(total("v"), F.count("v")).alias("m")).first()
    assert row["m"] == 25.01
    empty = df.where(F.col("v").isNull()).agg(r2_mean(total("v"), F.count("v")).alias("m")).first()
    assert empty["m"] is None
