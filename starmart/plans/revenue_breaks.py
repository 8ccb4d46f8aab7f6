"""Days on which the level of a category's daily revenue changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_day
from starmart.functions.money import merged_total, total, total_value
from starmart.plans.marts import published_star

#: Days in the shortest period.
SHORTEST = 28
#: Costs that differ by less than this part of the largest possible one count as equal.
EQUAL = 1e-12


def best_periods(revenue: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """The first days of the periods that best explain a daily series.

    Minimizes the squared distances of days from the mean of their period,
    plus a price per period that grows with the noise from one day to the next. Of
    equal results the one with the fewest periods counts, then the one with
    the earliest breaks. Every start is solved once, from the end backwards,
    by the best first period that can follow it.
    """
    n = len(revenue)
    price = np.log(n) * np.mean(np.diff(revenue) ** 2) if n > 1 else 0.0
    centred = revenue - revenue.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (centred, centred**2))
    equal = EQUAL * (squares[-1] + price)
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in [*range(n - shortest, 0, -1), 0]:
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        own = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        whole = own + price + cost[ends]
        close = ends[whole <= whole.min() + equal]
        end = close[np.argmin(periods[close])]
        cost[start], periods[start], following[start] = whole.min(), periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def revenue_breaks(fact: DataFrame, product: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Cut the daily revenue of each product category into periods of ``shortest`` days or more with a steady level.

    Returns ``product_category``, ``first_day``, ``last_day`` and
    ``mean_revenue`` per period; see :func:`best_periods`. The series run from
    the first to the last sale day of all categories, and days without sales
    count 0. Undated sales are left out. Sales are summed per day first, so a
    task holds one number for each day of a category.
    """
    daily = fact.groupBy("product_key", calendar_day("date_key").alias("day")).agg(total("sale_total_price").alias("_sum"))
    daily = daily.where("day is not null").join(product.select("product_key", "product_category"), "product_key")
    daily = daily.groupBy("product_category", "day").agg(merged_total("_sum").alias("_sum"))
    ends = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    daily = daily.select("product_category", "day", F.coalesce(total_value("_sum"), F.lit(0.0)).alias("revenue"), ends.alias("ends"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = (pd.Timestamp(rows["ends"].iloc[0][k]) for k in ("first", "last"))
        series = rows.set_index(pd.DatetimeIndex(rows["day"]))["revenue"].reindex(pd.date_range(first, last), fill_value=0.0)
        starts = best_periods(series.to_numpy(), shortest)
        stops = [*starts[1:], len(series)]
        return pd.DataFrame(
            {
                "product_category": rows["product_category"].iloc[0],
                "first_day": series.index[starts].date,
                "last_day": series.index[np.array(stops) - 1].date,
                "mean_revenue": [series.iloc[a:b].mean() for a, b in zip(starts, stops)],
            }
        )

    return daily.groupBy("product_category").applyInPandas(
        cut, "product_category string, first_day date, last_day date, mean_revenue double"
    )


def revenue_breaks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of steady revenue per category in the published star tables."""
    s = published_star(spark, source_dir)
    return revenue_breaks(s["fact"], s["product"])
