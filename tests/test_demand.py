"""Demand forecasts against a direct solution and on held-out sales."""

import os
import random

import numpy as np
import pytest

from starmart.plans.demand import demand_forecast, forecast_errors
from starmart.sources.tables import read_table

FACT = "product_key string, date_key bigint, sale_quantity int"


def _direct(sales):
    """The forecasts by weighted least squares over one row per product and month."""
    units, months = {}, sorted({d // 10000 * 12 + d // 100 % 100 - 1 for _, d, _ in sales})
    for p, d, q in sales:
        key = p, d // 10000 * 12 + d // 100 % 100 - 1
        units[key] = units.get(key, 0) + (q or 0)
    products = sorted({p for p, *_ in sales})

    def features(p, month):
        back = lambda a, b: sum(units.get((p, month - i), 0) for i in range(a, b + 1)) / (b - a + 1)
        return [back(1, 1), back(1, 3), back(1, 6), back(1, 12), back(1, month - months[0]), 1.0]

    known = lambda month: [p for p in products if any(k == p and m < month for k, m in units)]
    found = {}
    for month in (months[-1], months[-1] + 1):
        rows = [(features(p, m), units.get((p, m), 0)) for m in range(max(month - 12, months[0] + 1), month) for p in known(m)]
        root = np.array([(1 + x[3]) ** -0.5 for x, _ in rows])
        weights = np.linalg.lstsq(np.array([x for x, _ in rows]) * root[:, None], np.array([y for _, y in rows]) * root, rcond=None)[0]
        for p in known(month):
            found[month // 12 * 100 + month % 12 + 1, p] = max(0.0, features(p, month) @ weights)
    return found


def test_forecast_is_the_direct_solution(spark):
    # Made-up sales over two years; the last month has a product never sold before.
    rng = random.Random(4)
    sales = [(f"p{int(rng.random() ** 2 * 20)}", (2021 + rng.randrange(2)) * 10000 + rng.randint(1, 12) * 100 + 5, rng.choice([1, 2, 5, None])) for _ in range(1500)]
    sales += [("new", 20221231, 3), *sales[:50]]
    odd = [("p1", None, 9), ("p1", 20221399, 9), ("undated", 7, 9)]
    got = {(r["month"], r["product_key"]): r["units"] for r in demand_forecast(spark.createDataFrame(sales + odd, FACT)).collect()}
    want = _direct(sales)
    assert got.keys() == want.keys() and (202212, "new") not in got and (202301, "new") in got
    assert got == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}


def test_the_latest_month_does_not_tell_its_own_forecast(spark):
    sales = [(f"p{i % 5}", 20220000 + (1 + i % 6) * 100 + 1, i % 4) for i in range(90)]
    latest = lambda rows: {r["product_key"]: r["units"] for r in demand_forecast(spark.createDataFrame(rows, FACT)).where("month = 202206").collect()}
    changed = [(p, d, q * 50 if d == 20220601 else q) for p, d, q in sales]
    assert latest(sales) == pytest.approx(latest(changed))


def test_short_histories(spark):
    one = spark.createDataFrame([("a", 20221203, 4), ("a", 20221203, None), ("b", 20221204, 1)], FACT)
    assert sorted(map(tuple, demand_forecast(one).select("month", "product_key", "sold").collect())) == [(202301, "a", None), (202301, "b", None)]
    assert demand_forecast(one.limit(0)).count() == 0


def test_forecast_beats_repeating_the_month_before(spark, data_root):
    error, repeated = forecast_errors(demand_forecast(read_table(spark, os.path.join(data_root, "sf0.1"), "star_fact")))
    assert 0 < error <= 0.9 * repeated
