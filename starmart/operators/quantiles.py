"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def exact_quantiles(
    counts: DataFrame, key: str, value: str, fractions: dict[str, tuple[int, int]], *, rows: str = "n", total: str = "rows"
) -> DataFrame:
    """Quantiles of ``value`` per ``key``, each a value that occurs.

    ``counts`` has ``rows``, the number of rows with each key and value, and
    may hold a pair more than once. ``fractions`` names the quantiles as
    (numerator, denominator); the quantile is the smallest value that at least
    this part of the key's rows do not exceed. Also returns the number of rows
    as ``total``.

    Values are counted, then dealt into ranges of key and value. The counts of
    a key's ranges tell which range holds a quantile and how many rows come
    before it, and a running sum within that range finds it. So no key is
    sorted or gathered by one task, even if it holds most of the rows.
    """
    merged = counts.groupBy(key, value).agg(F.sum(rows).alias("_n"))
    placed = materialize(merged.repartitionByRange(key, value).withColumn("_range", F.spark_partition_id()), "quantiles")
    ranges = placed.groupBy(key, "_range").agg(F.sum("_n").alias("_size"))
    # One row per key and range.
    before = F.sum("_size").over(Window.partitionBy(key).orderBy("_range")) - F.col("_size")
    whole = F.sum("_size").over(Window.partitionBy(key))
    ranges = ranges.select(F.col(key).alias("_key"), "_range", "_size", before.alias("_before"), whole.alias("_all"))
    wanted = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in fractions.values()))
    within = lambda f: (F.col("_before") * f["b"] < F.col("_all") * f["a"]) & ((F.col("_before") + F.col("_size")) * f["b"] >= F.col("_all") * f["a"])
    ranges = ranges.where(F.exists(wanted, within)).withColumnRenamed("_range", "_own")
    inside = placed.join(ranges, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_own")))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_range").orderBy(value))
    inside = inside.withColumn("_upto", upto)
    found = [F.min(F.when(F.col("_upto") * b >= F.col("_all") * a, F.col(value))).alias(name) for name, (a, b) in fractions.items()]
    return inside.groupBy(key).agg(F.max("_all").alias(total), *found)
