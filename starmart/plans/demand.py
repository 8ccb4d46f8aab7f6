"""How many units of each product will sell next month, so that stores can reorder in time."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_day
from starmart.session import materialize
from starmart.sources.tables import read_table

log = logging.getLogger(__name__)

#: Months that a forecast is learned from.
LEARNED_MONTHS = 12
#: What a forecast is made of: the first and last month back that count, averaged per month.
AVERAGES = {"last_month": (1, 1), "quarter": (1, 3), "half_year": (1, 6), "year": (1, 12)}
FEATURES = [*AVERAGES, "ever", "one"]


def sales_history(fact: DataFrame) -> DataFrame:
    """Units of each product in a month beside its sales before that month.

    One row per product and month, from ``LEARNED_MONTHS`` before the latest
    month with sales to the month after it, if the product had sales before.
    Months are counted from year 0. ``units`` is what was sold in the month,
    and ``FEATURES`` are averages of the months before. Undated sales are left out.
    """
    day = calendar_day("date_key")
    sales = fact.select("product_key", (F.year(day) * 12 + F.month(day) - 1).alias("sold"), F.coalesce("sale_quantity", F.lit(0)).alias("units"))
    monthly = materialize(sales.where("sold is not null").groupBy("product_key", "sold").agg(F.sum("units").alias("units")), "demand")
    ends = monthly.agg(F.struct(F.min("sold").alias("first"), F.max("sold").alias("latest"))).scalar()
    dated = monthly.withColumn("ends", ends)
    month = F.explode(F.sequence(F.greatest("sold", F.col("ends.latest") - LEARNED_MONTHS), F.col("ends.latest") + 1))
    dated = dated.withColumn("month", month).withColumn("back", F.col("month") - F.col("sold"))

    def average(since: int, until: int) -> Column:
        return F.sum(F.when(F.col("back").between(since, until), F.col("units")).otherwise(0)) / (until - since + 1)

    before = F.sum(F.when(F.col("back") > 0, F.col("units")).otherwise(0))
    return (
        dated.groupBy("product_key", "month", F.col("ends.latest").alias("latest"), F.col("ends.first").alias("first"))
        .agg(
            average(0, 0).alias("units"), *(average(*months).alias(name) for name, months in AVERAGES.items()),
            before.alias("before"), F.max("back").alias("oldest"),
        )
        .where("oldest > 0")
        .withColumn("ever", F.col("before") / (F.col("month") - F.col("first")))
        .withColumn("one", F.lit(1.0))
        .drop("before", "oldest", "first")
    )


def _learn(history: DataFrame) -> dict[int, np.ndarray]:
    """Weights of ``FEATURES`` for the latest month and the one after it, by least squares over the months before each.

    Units vary the more the more of a product is sold, so products with many sales weigh less. Spark sums products of features per month; only these few sums are solved here.
    """
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in [*FEATURES[i:], "units"]]
    sums = history.groupBy("month", "latest").agg(*(F.sum(F.col(a) * F.col(b) / (1 + F.greatest("year", F.lit(0.0)))).alias(f"{a}*{b}") for a, b in pairs)).collect()
    found = {}
    for month in {r["latest"] + i for r in sums for i in (0, 1)}:
        known = [r for r in sums if month - LEARNED_MONTHS <= r["month"] < month]
        if not known:
            found[month] = np.array([float(name == "ever") for name in FEATURES])
            continue
        total = {pair: sum(r[f"{pair[0]}*{pair[1]}"] for r in known) for pair in pairs}
        square = [[total.get((a, b), total.get((b, a))) for b in FEATURES] for a in FEATURES]
        found[month] = np.linalg.lstsq(np.array(square), np.array([total[a, "units"] for a in FEATURES]), rcond=1e-9)[0]
    return found


def demand_forecast(fact: DataFrame) -> DataFrame:
    """Expected units of every product in the latest month with sales and in the month after it.

    The latest month is forecast from the sales before it alone, which shows how good forecasts are:
    ``sold`` has what was really sold then and ``last_month`` the units of
    the month before; ``sold`` is NULL for the month to come. Months are
    written yyyyMM. A forecast is a weighted sum of a product's averages over
    the last month, quarter, half year and year and over its whole history,
    never below 0. Without earlier months to learn from it is the
    average of the history.
    """
    history = materialize(sales_history(fact), "demand")
    expected = F.lit(None).cast("double")
    for month, weights in _learn(history).items():
        value = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(0.0))
        expected = F.when(F.col("month") == month, F.greatest(value, F.lit(0.0))).otherwise(expected)
    return history.where("month >= latest").select(
        F.expr("cast(month div 12 * 100 + month % 12 + 1 as int)").alias("month"),
        "product_key",
        expected.alias("units"),
        F.when(F.col("month") == F.col("latest"), F.col("units")).alias("sold"),
        "last_month",
    )


def forecast_errors(forecast: DataFrame) -> tuple[float, float]:
    """Squared errors over the latest month: of the forecast, and of repeating the month before."""
    error = lambda guess: F.coalesce(F.sum((F.col(guess) - F.col("sold")) ** 2), F.lit(0.0))
    return tuple(forecast.agg(error("units"), error("last_month")).first())


def demand_forecast_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts from the published fact; their error is logged beside that of repeating the month before."""
    forecast = materialize(demand_forecast(read_table(spark, source_dir, "star_fact")), "demand")
    log.info("squared error of the forecast: %s, of repeating the month before: %s", *forecast_errors(forecast))
    return forecast.select("month", "product_key", "units")
