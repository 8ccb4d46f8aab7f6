"""Group users' events into visits while they arrive, however late.

Events and visits are stored by day. A batch adds its events to their days and
writes the visits of these days anew, so work grows with the days that a batch
touches and not with all events. A visit that passes midnight is stored in one
part per day, and the parts are put together on reading. The visits of a batch
are written last and make the batch visible; a batch that is repeated after a
stop replaces what its first run wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A visit ends when so many minutes pass without an event.
MINUTES = 30


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def _joined(pieces: DataFrame, *keys: str) -> DataFrame:
    """``pieces`` (``first``, ``last``, ...) with ``visit``, the start of the visit that each belongs to within its ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first")
    pause = _micros("first") - F.lag(_micros("last")).over(order)
    starts = F.when(F.coalesce(pause >= MINUTES * 60_000_000, F.lit(True)), F.col("first"))
    return pieces.withColumn("_start", starts).withColumn("visit", F.last("_start", ignorenulls=True).over(order)).drop("_start")


def visits_by_day(events: DataFrame) -> DataFrame:
    """The visits of every user and day: ``user_id``, ``day``, ``first``, ``last`` and ``n``, the number of distinct ids.

    Events of one half hour are always one visit, so they are summed up before
    a user's times are put in order, and a busy user takes few rows there. An
    id that occurs in several half hours of a visit is counted once.
    """
    own = ["user_id", "day"]
    slot = F.floor(_micros("ts") / (MINUTES * 60_000_000)).alias("slot")
    ids = events.groupBy(*own, slot, "event_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    slots = ids.groupBy(*own, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count("event_id").alias("n"))
    slots = _joined(slots, *own)
    repeated = ids.groupBy(*own, "event_id").agg(F.collect_set("slot").alias("slots")).where(F.size("slots") > 1)
    again = repeated.withColumn("slot", F.explode("slots")).join(slots.select(*own, "slot", "visit"), [*own, "slot"])
    again = again.groupBy(*own, "visit", "event_id").agg((F.count("slot") - 1).alias("more"))
    again = again.groupBy(*own, "visit").agg(F.sum("more").alias("more"))
    visits = slots.groupBy(*own, "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    n = F.col("n") - F.coalesce("more", F.lit(0))
    return visits.join(again, [*own, "visit"], "left").select("user_id", "first", "last", n.alias("n"), "day")


def update_visits(events: DataFrame, batch: int, folder: str) -> None:
    """Add the events of one batch to ``folder`` and bring the visits of their days up to date.

    Rows without a user or time are left out, and repeated rows change nothing.
    """
    known = events.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id", F.to_date("ts").alias("day"))
    known.distinct().write.mode("overwrite").partitionBy("day").parquet(f"{folder}/events/batch={batch}")
    stored = _stored(events.sparkSession, folder, "events").where(F.col("batch") <= batch)
    # One value at most for every day of the calendar.
    days = [r["day"] for r in stored.where(F.col("batch") == batch).select("day").distinct().collect()]
    touched = stored.where(F.col("day").isin(days))
    visits_by_day(touched).write.mode("overwrite").partitionBy("day").parquet(f"{folder}/visits/batch={batch}")


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    columns = {"events": "ts timestamp, event_id bigint", "visits": "first timestamp, last timestamp, n bigint"}[name]
    return spark.read.schema(f"user_id bigint, {columns}, batch int, day date").parquet(f"{folder}/{name}")


def run_visit_stream(events: DataFrame, folder: str, checkpoint_dir: str, *, until_caught_up: bool = True):
    """Keep the visits in ``folder`` current from a stream of events with ``user_id``, ``ts`` and ``event_id``.

    With ``until_caught_up`` the job takes in everything present now and stops;
    the next run goes on from the progress recorded in ``checkpoint_dir``.
    """
    writer = events.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda rows, batch: update_visits(rows, batch, folder))
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """All visits as of the last batch: ``user_id``, ``visit_start``, ``visit_end`` and ``events_count``.

    A visit is a longest run of a user's events in which each comes less than
    half an hour after the one before. Only visits that pass midnight are
    counted again from their events, as an id may occur on both days.
    """
    parts = _stored(spark, folder, "visits")
    newest = parts.groupBy("day").agg(F.max("batch").alias("batch"))
    parts = _joined(parts.join(newest, ["day", "batch"]), "user_id")
    visits = parts.groupBy("user_id", "visit").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.when(F.count("day") > 1, F.collect_list("day")).alias("days")
    )
    long = visits.where("days is not null").select("user_id", "visit", "last", F.explode("days").alias("day"))
    events = _stored(spark, folder, "events").join(long, ["user_id", "day"]).where("ts between visit and last")
    counted = events.groupBy("user_id", "visit").agg(F.count_distinct("event_id").alias("counted"))
    return visits.join(counted, ["user_id", "visit"], "left").select(
        "user_id", F.col("visit").alias("visit_start"), F.col("last").alias("visit_end"), F.coalesce("counted", "n").alias("events_count")
    )
