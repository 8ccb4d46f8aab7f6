"""How far users get on a path of steps, such as from a first view to a purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

STEPS = ("view", "click", "signup", "purchase")
HOURS = 24


def event_funnel(events: DataFrame, steps: Sequence[str] = STEPS, hours: int = HOURS) -> DataFrame:
    """The most ``steps`` that each user completed in order within ``hours`` of the first, and when that was first reached.

    An attempt starts with any event of the first step. Every further step is
    later than the one before; other events may lie between. Users without a
    first step have 0 and NULL. Rows without a time or type are no step.

    Of all attempts under way, only the one that started last matters: it has
    the most time left. So each event looks up the latest start among earlier
    events of the step before it, which is a running maximum. Attempts are
    grouped by the period of ``hours`` in which they start, and an event takes
    part in its own period and the one before. So a very busy user is spread
    over many tasks, and the results of the periods are merged.
    """
    span = hours * 3_600_000_000
    number = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("int")
    rows = events.select("user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), number.alias("step"), "ts")
    rows = rows.where((F.col("step") > 0) & F.col("at").isNotNull() & F.col("user_id").isNotNull()).distinct()
    period = F.floor(F.col("at") / span)
    periods = F.when(F.col("step") == 1, F.array(period)).otherwise(F.array(period - 1, period))
    rows = rows.withColumn("period", F.explode(periods)).withColumn("start", F.when(F.col("step") == 1, F.col("at")))
    earlier = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    for step in range(2, len(steps) + 1):
        latest = F.max(F.when(F.col("step") == step - 1, F.col("start"))).over(earlier)
        reached = (F.col("step") == step) & (F.col("at") - latest <= span)
        rows = rows.withColumn("start", F.when(reached, latest).otherwise(F.col("start")))
    best = rows.where("start is not null").groupBy("user_id").agg(F.min(F.struct((-F.col("step")).alias("left"), "ts")).alias("best"))
    users = events.where("user_id is not null").select(F.col("user_id").alias("_user")).distinct()
    return users.join(best, F.col("_user") == F.col("user_id"), "left").select(
        F.col("_user").alias("user_id"), F.coalesce(-F.col("best.left"), F.lit(0)).alias("steps_reached"),
        F.col("best.ts").alias("reached_at"),
    )


def event_funnel_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps from a first view to a purchase within a day, per user of ``events``."""
    return event_funnel(read_table(spark, source_dir, "events"))
