"""Exact money arithmetic against Python's decimal module."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.money import r2_mean, r2_total
from starmart.functions.money import total as money_total

amounts = st.one_of(
    st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 100),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda m: m / 1000),
    st.sampled_from([1.005, -1.005, 2.675, 0.125, 1e-7, 0.1 + 0.2]),
)


def cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), amounts), min_size=1, max_size=30), min_size=1, max_size=20))
def test_group_sums_and_means_round_exactly(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r["g"]: (r["total"], r["mean"])
        for r in df.groupBy("g")
        .agg(r2_total(money_total("v")).alias("total"), r2_mean(money_total("v"), F.count("v")).alias("mean"))
        .collect()
    }
    for g, values in enumerate(groups):
        present = [Decimal(repr(v)) for v in values if v is not None]
        total = sum(present, Decimal(0)) if present else None
        want_total = cents(total) if present else None
        want_mean = cents(total / len(present)) if present else None
        assert got[g] == (want_total, want_mean), (values, got[g])
