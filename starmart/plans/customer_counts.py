"""Distinct customers of any stores and months, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir
from starmart.sources.tables import read_table

#: Binary logarithm of the buckets of a summary: one standard error is about 0.8%, and 16 kB the most it takes.
PRECISION = 14
ALL = "all"


def summarize_customers(fact: DataFrame) -> DataFrame:
    """One mergeable summary of the customers per ``store_key`` and ``month`` (yyyyMM, NULL for undated sales)."""
    month = F.floor(F.col("date_key") / 100).cast("string").alias("month")
    return fact.groupBy("store_key", month).agg(F.hll_sketch_agg("customer_key", PRECISION).alias("customers"))


def count_customers(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Distinct customers per ``keys``, by merging summaries; a customer of several of them counts once."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return summaries.groupBy(*keys).agg(merged.cast("double").alias("customers"))


def distinct_customers(summaries: DataFrame) -> DataFrame:
    """Distinct customers of every store and of all stores together, per month, per year and in all.

    Undated sales only count in the whole period. Summaries are merged over
    months first, so those of all stores are built from one summary per store and period.
    """
    periods = F.array_compact(F.array(F.col("month"), F.substring("month", 1, 4), F.lit(ALL)))
    dated = summaries.select("store_key", F.explode(periods).alias("period"), "customers")
    stores = dated.groupBy("store_key", "period").agg(F.hll_union_agg("customers").alias("customers"))
    scopes = F.explode(F.array(F.col("store_key"), F.lit(ALL))).alias("store_key")
    return count_customers(stores.select(scopes, "period", "customers"), "store_key", "period")


def distinct_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the summaries of the published fact, then count customers from them alone."""
    folder = new_run_dir(spark, "customer-summaries")
    summarize_customers(read_table(spark, source_dir, "star_fact")).write.parquet(folder)
    return distinct_customers(spark.read.parquet(folder))
