"""How long customers stay away before they buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_day
from starmart.sources.tables import read_table


def customer_return_curve(fact: DataFrame) -> DataFrame:
    """The share of customers still away after so many days, counting those who have not returned yet.

    Every sale day of a customer starts a wait, which ends on the next one or
    is still open on the last sale day of all customers (a Kaplan-Meier
    estimate). Returns ``days``, ``at_risk`` (waits at least that long),
    ``returned`` (waits that ended then) and ``away_share``. Undated sales are
    left out. A customer is put in order by distinct days, and waits are
    counted by length before they are summed up in order.
    """
    visits = fact.select("customer_key", calendar_day("date_key").alias("day")).where("day is not null").distinct()
    last = visits.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("customer_key").orderBy("day"))
    waits = visits.withColumn("next", following).select(
        F.date_diff(F.coalesce("next", last), "day").alias("days"), F.col("next").isNotNull().cast("int").alias("ended")
    )
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("returned"))
    # At most one row for every day of the calendar.
    longer = Window.orderBy(F.desc("days"))
    lengths = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return lengths.select("days", "at_risk", "returned", share.alias("away_share"))


def customer_return_curve_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waits between purchases in the published fact."""
    return customer_return_curve(read_table(spark, source_dir, "star_fact"))
