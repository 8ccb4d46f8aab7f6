"""Laws of queries whose output has no fixed reference SQL."""

import os

from pyspark.sql import functions as F

from starmart.operators.columns import normalize_headers
from starmart.plans import staging, star
from starmart.schema import EXTRACT_COLUMNS


def test_normalize_headers_is_idempotent_and_keeps_values(spark, data_root):
    raw = staging.read_extract(spark, os.path.join(data_root, "odd"))
    messy = raw.toDF(*[("﻿" if i == 0 else "") + f"  {c.upper()}\t" for i, c in enumerate(raw.columns)])
    once = normalize_headers(messy)
    twice = normalize_headers(once)
    assert once.columns == list(EXTRACT_COLUMNS) == twice.columns
    assert once.exceptAll(raw).count() == 0 and raw.exceptAll(once).count() == 0


def test_unambiguous_key_is_one_to_one_on_real_tuples(spark, data_root):
    df = star.surrogate_key_unambiguous_query(spark, os.path.join(data_root, "odd"))
    tuples = df.drop("customer_key")
    assert df.where(F.col("customer_key").isNull()).count() == 0
    assert df.select("customer_key").distinct().count() == tuples.distinct().count() == df.count()


def test_default_key_merges_shifted_nulls_but_unambiguous_does_not(spark):
    # Made-up customers whose NULL pet name and NULL country shift parts.
    rows = [("a@x", "Ann", "Lee", None, "Rex"), ("a@x", "Ann", "Lee", "Rex", None)]
    schema = "customer_email string, customer_first_name string, customer_last_name string, customer_country string, customer_pet_name string"
    df = spark.createDataFrame(rows, schema)
    from starmart.functions.keys import surrogate_key, unambiguous_key
    from starmart.schema import CUSTOMER_NATURAL_KEY

    keys = df.select(surrogate_key(*CUSTOMER_NATURAL_KEY).alias("k"), unambiguous_key(*CUSTOMER_NATURAL_KEY).alias("u")).collect()
    assert keys[0]["k"] == keys[1]["k"]
    assert keys[0]["u"] != keys[1]["u"]
