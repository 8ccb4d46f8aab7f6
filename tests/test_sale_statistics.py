"""Statistics of sales against direct solutions, on sales made up for the tests."""

import itertools
import os
import random
from datetime import date, timedelta

import numpy as np
import pytest

from starmart.operators.quantiles import exact_quantiles
from starmart.plans import influence
from starmart.plans.customer_counts import count_customers, distinct_customers, distinct_customers_query, summarize_customers
from starmart.plans.customer_returns import customer_return_curve
from starmart.plans.customers_sql import DISTINCT_CUSTOMERS_SQL
from starmart.plans.influence import product_influence
from starmart.plans.revenue_breaks import best_periods, revenue_breaks
from starmart.plans.sale_statistics import price_response
from starmart.session import materialize
from tests.helpers import duckdb_over

FACT = "customer_key string, product_key string, date_key bigint, sale_quantity int, sale_total_price double"
PRODUCT = "product_key string, product_category string"


def test_quantiles_of_a_group_with_most_rows(spark):
    rng = random.Random(5)
    rows = [("big", float(rng.randrange(300)), rng.randint(1, 9)) for _ in range(4000)] + [("a", 2.0, 1), (None, 1.0, 1), (None, 4.0, 1)]
    rows += [("four", float(i), 1) for i in (1, 2, 3, 4)]
    counts = spark.createDataFrame(rows, "k string, v double, n int")
    got = {r["k"]: tuple(r)[1:] for r in exact_quantiles(counts, "k", "v", {"low": (1, 4), "mid": (1, 2), "high": (3, 4)}).collect()}
    for key in {r[0] for r in rows}:
        values = sorted(v for k, v, n in rows if k == key for _ in range(n))
        assert got[key] == (len(values), *(values[-(-len(values) * q // 4) - 1] for q in (1, 2, 3)))
    assert got["four"] == (4, 1.0, 2.0, 3.0)


def test_price_response_is_the_direct_solution(spark):
    rng = random.Random(6)
    sales = []
    for p in range(6):
        for _ in range(rng.randint(1, 30)):
            units, price = rng.randint(1, 9), rng.choice([4.99, 5.49, 7.0]) * (p + 1)
            sales.append((f"p{p}", units, round(units * price, 2)))
    sales += [("p0", 0, 5.0), ("p0", None, 5.0), ("p0", 3, 0.01), ("p0", 2, None), ("flat", 2, 4.0), ("flat", 3, 6.0)]
    fact = spark.createDataFrame([("c", p, 20210101, q, t) for p, q, t in sales], FACT)
    product = spark.createDataFrame([*((f"p{i}", "x" if i else None) for i in range(6)), ("flat", "flat")], PRODUCT)
    got = {r[0]: tuple(r)[1:] for r in price_response(fact, product).collect()}
    for category, products in ((None, ["p0"]), ("x", [f"p{i}" for i in range(1, 6)])):
        own = [(p, np.log(round(t / q, 2)), np.log(q)) for p, q, t in sales if p in products and q and t and round(t / q, 2) > 0]
        # One constant per product and one slope.
        table = np.array([[x, *(p == k for k in products)] for p, x, _ in own], float)
        y = np.array([y for *_, y in own])
        solution, rest, *_ = np.linalg.lstsq(table, y, rcond=None)
        error = np.sqrt(rest[0] / (len(own) - len(products) - 1) * np.linalg.inv(table.T @ table)[0, 0])
        assert got[category] == pytest.approx((len(own), len(products), solution[0], error))
    assert got["flat"] == (2, 1, None, None)


def test_return_curve_worked_out_by_hand(spark):
    # Waits: a 2, 3 and open 5; b 5 and open 5; c open 0.
    days = [("a", 1), ("a", 3), ("a", 6), ("b", 1), ("b", 6), ("c", 11), ("a", 3)]
    fact = spark.createDataFrame([(c, "p", 20210200 + d, 1, 1.0) for c, d in days] + [("c", "p", None, 1, 1.0), ("c", "p", 20210230, 1, 1.0)], FACT)
    got = sorted(map(tuple, customer_return_curve(fact).collect()))
    assert got == [(2, 5, 1, 0.8), (3, 4, 1, pytest.approx(0.6)), (5, 3, 1, pytest.approx(0.4))]


def _all_cuts(n, shortest):
    inner = range(shortest, n - shortest + 1)
    for size in range(n // shortest):
        for cuts in itertools.combinations(inner, size):
            if all(b - a >= shortest for a, b in itertools.pairwise((0, *cuts, n))):
                yield [0, *cuts]


@pytest.mark.parametrize("seed", range(6))
def test_periods_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 40, 4), rng.integers(2, 6, 4))
    series = levels + rng.integers(0, 4, len(levels)).astype(float)
    price = 2 * np.log(len(series)) * np.mean(np.diff(series) ** 2) / 2

    def cost(cuts):
        parts = [series[a:b] for a, b in itertools.pairwise((*cuts, len(series)))]
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts), 6), len(parts), cuts

    assert best_periods(series, 3) == min(map(cost, _all_cuts(len(series), 3)))[2]


def test_steady_revenue_is_one_period():
    assert best_periods(np.full(200, 10.01)) == [0] and best_periods(np.ones(1)) == [0]
    assert best_periods(np.array([5.0] * 28 + [9.0] * 27)) == [0]


def test_breaks_cover_all_days(spark):
    start = date(2021, 1, 1)
    key = lambda i: int((start + timedelta(days=i)).strftime("%Y%m%d"))
    sales = [("c", "p", key(i), 1, 10.0 if i < 60 else 90.0) for i in range(120)]
    sales += [("c", "q", key(3), 1, 5.0), ("c", "q", key(3), 1, None), ("c", "q", None, 1, 7.0), ("c", "p", 20219999, 1, 1e6)]
    got = revenue_breaks(spark.createDataFrame(sales, FACT), spark.createDataFrame([("p", "food"), ("q", None)], PRODUCT)).collect()
    day = lambda i: start + timedelta(days=i)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("food", day(0), day(59), 10.0), ("food", day(60), day(119), 90.0), (None, day(0), day(119), pytest.approx(5 / 120))], key=repr
    )


def test_influence_is_that_of_the_dense_walk(spark):
    rng = random.Random(9)
    buyer = lambda: "guest" if rng.random() < 0.3 else f"c{rng.randrange(12)}"
    sales = [(buyer(), f"p{int(rng.random() ** 2 * 15)}", 20210101 + rng.randrange(20)) for _ in range(300)]
    products = sorted({p for _, p, _ in sales})
    walk = np.zeros((len(products), len(products)))
    sold = np.array([sum(p == q for _, p, _ in sales) for q in products])
    for customer, product, day in sales:
        before = [products.index(p) for c, p, d in sales if c == customer and d < day]
        for p in before:
            walk[products.index(product), p] += 1 / len(before) / sold[products.index(product)]
    share = np.full(len(products), 1 / len(products))
    for _ in range(200):
        followed = 0.85 * share @ walk
        share = followed + (1 - followed.sum()) / len(products)
    fact = spark.createDataFrame([(c, p, d, 1, 1.0) for c, p, d in sales] + [("c1", "undated", None, 1, 1.0)], FACT)
    got = {r["product_key"]: (r["influence"], r["lift"]) for r in product_influence(fact).collect()}
    assert got == {p: pytest.approx((s, s * len(sales) / n), rel=1e-4) for p, s, n in zip(products, share, sold)}
    assert product_influence(fact.limit(0)).count() == 0


def test_influence_rounds_carry_no_long_keys(spark, monkeypatch):
    written = []
    monkeypatch.setattr(influence, "materialize", lambda df, purpose: written.append((purpose, df)) or materialize(df, purpose))
    fact = [("c", "p", 20210101, 1, 1.0), ("c", "q", 20210102, 1, 1.0), (None, "p", 20210103, 1, 1.0), ("c", None, 20210103, 1, 1.0)]
    got = product_influence(spark.createDataFrame(fact, FACT)).collect()
    assert {r["product_key"] for r in got} == {"p", "q", None}
    assert sum(r["influence"] for r in got) == pytest.approx(1)
    rounds = [df for purpose, df in written if purpose in ("influence", "influence-days")] + [[df for p, df in written if p == "influence-sales"][-1]]
    assert len(rounds) > 3 and not any(kind == "string" for df in rounds for _, kind in df.dtypes)


def test_customer_counts_are_near_the_exact_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want = {r[:2]: r[2] for r in duckdb_over(folder).execute(DISTINCT_CUSTOMERS_SQL).fetchall()}
    got = {tuple(r)[:2]: r[2] for r in distinct_customers_query(spark, folder).collect()}
    assert got == {k: pytest.approx(n, rel=0.05) for k, n in want.items()}


def test_merged_summaries_count_a_customer_once(spark):
    rows = [(f"s{i % 3}", f"c{i % 20_000}", 20210101 + 100 * (i % 5)) for i in range(60_000)] + [("s0", "late", None)] * 2
    fact = spark.createDataFrame(rows, "store_key string, customer_key string, date_key bigint")
    summaries = summarize_customers(fact)
    some = summaries.where("store_key in ('s0', 's1') and month in ('202101', '202103')")
    exact = len({c for s, c, d in rows if s in ("s0", "s1") and d in (20210101, 20210301)})
    assert count_customers(some).first()[0] == pytest.approx(exact, rel=0.05)
    counts = {(r[0], r[1]): r[2] for r in distinct_customers(summaries).collect()}
    assert counts["all", "all"] == pytest.approx(20_001, rel=0.05) and ("s0", None) not in counts
