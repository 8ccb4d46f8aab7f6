"""Lenient parsing against a plain Python statement of the same rules."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mdy_date
from starmart.functions.numbers import parse_double_text, parse_integer_text

WHITE = " \t\n\x0b\f\r"
INTEGER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_integer(text, bits):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not INTEGER.fullmatch(t):
        return None
    whole = t.split(".")[0]
    if whole in ("", "+", "-"):
        return 0
    value = int(whole)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def python_double(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    return float(t) if DOUBLE.fullmatch(t) else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,\tx", max_size=12),
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,4})? ?\Z"),
)
date_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{1,3}/[0-9]{1,3}/[0-9]{2,5}\Z"),
    st.text(alphabet="0123456789/- x", max_size=12),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=200))
def test_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        parse_integer_text(F.col("v"), "int"), parse_integer_text(F.col("v"), "bigint"), parse_double_text(F.col("v"))
    ).collect()
    for v, (i, b, d) in zip(values, rows):
        assert (i, b) == (python_integer(v, 32), python_integer(v, 64)), v
        assert d == python_double(v), v


@settings(max_examples=8, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=200))
def test_dates_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_mdy_date(F.col("v"))).collect()
    for v, (d,) in zip(values, rows):
        assert d == python_date(v), v
