"""Distributed operators against brute-force answers on small rows with ties and NULLs."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.aggregates import agg_avg_money, agg_count, agg_count_distinct, agg_max, agg_sum, dedup_by_key, pearson
from starmart.operators.joins import attach_scalar, join_fact_dim, join_star
from starmart.operators.windows import partition_count, partition_total, rank_by, rank_many


def brute_rank(values, descending, nulls_first):
    ranks = []
    for v in values:
        if v is None:
            ranks.append(1 if nulls_first else 1 + sum(x is not None for x in values))
            continue
        before = sum(1 for x in values if x is not None and (x > v if descending else x < v))
        nulls = sum(x is None for x in values) if nulls_first else 0
        ranks.append(1 + before + nulls)
    return ranks


@pytest.mark.parametrize("descending,nulls_first", [(True, False), (False, True), (True, True), (False, False)])
def test_rank_by_matches_brute_force(spark, descending, nulls_first):
    rng = random.Random(7)
    # Many ties, a hot value on a third of the rows, and NULLs.
    values = [rng.choice([None, 1.5, 2.0, 2.0, 3.25]) if i % 3 else 2.0 for i in range(300)]
    values += [rng.uniform(-100, 100) for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(7)
    out = rank_by(df, "v", "r", descending=descending, nulls_first=nulls_first)
    got = {r["id"]: r["r"] for r in out.collect()}
    assert len(got) == len(values)
    assert [got[i] for i in range(len(values))] == brute_rank(values, descending, nulls_first)


def test_rank_many_adds_independent_ranks(spark):
    rows = [(1, 3, None), (2, 3, 1), (3, None, 1), (4, 1, 7)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    out = rank_many(df, [("a", "ra", True, False), ("b", "rb", False, True)])
    got = sorted((r["id"], r["ra"], r["rb"]) for r in out.collect())
    assert got == [(1, 1, 1), (2, 1, 2), (3, 4, 2), (4, 3, 4)]


def test_rank_of_empty_and_all_null_input(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, v double")
    assert sorted(r["r"] for r in rank_by(df, "v", "r").collect()) == [1, 1]
    assert rank_by(df.where("id > 5"), "v", "r").count() == 0


def test_partition_total_groups_nulls_together(spark):
    rows = [("a", "x", 1.005), ("b", "x", 2.0), ("c", None, 1.0), ("d", None, None), ("e", "y", None)]
    df = spark.createDataFrame(rows, "k string, g string, v double")
    out = {r["k"]: r["t"] for r in partition_total(df, ["g"], "v", "t").collect()}
    assert out == {"a": 3.01, "b": 3.01, "c": 1.0, "d": 1.0, "e": None}
    counts = {r["k"]: r["n"] for r in partition_count(df, ["g"], "n").collect()}
    assert counts == {"a": 2, "b": 2, "c": 2, "d": 2, "e": 1}


def test_dedup_keeps_one_whole_row_regardless_of_partitioning(spark):
    rows = [("k", 2, "b", 1), ("k", None, "z", 9), ("k", None, "a", 5), ("j", 1, None, 3), ("j", 1, "a", 2), (None, 4, "n", 1), (None, 3, "m", 2)]
    df = spark.createDataFrame(rows, "key string, id int, x string, y int")
    expected = {("k", "a", 5), ("j", None, 3), (None, "m", 2)}
    for parts in (1, 3, 5):
        out = dedup_by_key(df.repartition(parts), "key", order=[F.col("id")], columns=["x", "y"])
        assert {(r["key"], r["x"], r["y"]) for r in out.collect()} == expected


def test_pearson_is_zero_when_undefined(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 1.0)], "x double, y double")
    assert df.agg(pearson(F.col("x"), F.col("y"))).first()[0] == 0.0
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson(F.col("x"), F.col("y"))).first()[0] == 0.0
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    assert 0.99 < line.agg(pearson(F.col("x"), F.col("y"))).first()[0] <= 1.0


def test_rank_plan_partitions_its_row_window_by_bucket(spark):
    df = spark.createDataFrame([(float(i % 37), i) for i in range(1000)], "v double, id long")
    plan = rank_by(df, "v", "r")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_b" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_values_are_spread_over_tasks_without_aqe(spark):
    rows = [(i, 7.0 if i % 3 == 0 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = rank_by(df, "v", "r")
        hot_tasks = ranked.where("v = 7.0").groupBy(F.spark_partition_id()).count().count()
        totals = partition_count(df.withColumn("g", F.when(F.col("v") == 7.0, "hot").otherwise(F.col("id").cast("string"))), ["g"], "n")
        group_tasks = totals.where("g = 'hot'").groupBy(F.spark_partition_id()).count().count()
        ranks = {r["id"]: r["r"] for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert hot_tasks > 1 and group_tasks > 1
    values = [v for _, v in rows]
    assert [ranks[i] for i in range(len(rows))] == brute_rank(values, True, False)


def test_a_key_with_a_hundredth_of_the_rows_is_split(spark):
    from starmart.operators.joins import join_per_key

    df = spark.range(20_000).select("id", F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("k"))
    table = df.groupBy("k").agg(F.count("*").alias("n")).withColumn("tag", F.col("k"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        joined = join_per_key(df, table, ["k"], ["k"], "n")
        assert joined.count() == 20_000
        assert joined.where("k = -1").groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_star_join_splits_a_frequent_key_and_loses_no_row(spark):
    sales = spark.range(3_000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 9 > 0, F.col("id").cast("string")).alias("k"))
    dim = sales.select("k", F.concat(F.lit("tag-"), "k").alias("tag")).distinct()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_star(sales, [(dim, "k", ["tag"])])
        assert joined.columns == ["k", "id", "tag"]
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Rows without a key match nothing.
    assert sorted(r["id"] for r in rows) == [i for i in range(3_000) if i % 9]
    assert all(r["tag"] == f"tag-{r['k']}" for r in rows)
    assert len({r["task"] for r in rows if r["k"] == "hot"}) > 1


@pytest.mark.parametrize("seed", [1, 2])
def test_salted_join_equals_plain_null_safe_join(spark, seed):
    from collections import Counter

    from starmart.operators.joins import join_per_key

    rng = random.Random(seed)
    keys = [None, "a", "b", "c", "hot"]
    rows = [(i, rng.choice(keys) if i % 2 else "hot", rng.choice([None, 1, 2])) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, k string, j int")
    table = df.groupBy("k", "j").agg(F.count(F.lit(1)).alias("n")).withColumn("tag", F.concat_ws("-", "k", "j"))
    renamed = table.withColumnsRenamed({"k": "tk", "j": "tj"})
    got = join_per_key(df, renamed, ["k", "j"], ["tk", "tj"], "n")
    plain = df.join(
        renamed, F.col("k").eqNullSafe(F.col("tk")) & F.col("j").eqNullSafe(F.col("tj")), "inner"
    ).drop("tk", "tj", "n")
    assert got.columns == ["id", "k", "j", "tag"]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.select(*got.columns).collect()))


def test_mirrored_ranks_match_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.0, 2.5, 2.5, 4.0]) for _ in range(200)] + [rng.uniform(0, 5) for _ in range(100)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    out = rank_many(df, [("v", "hi", True, False), ("v", "lo", False, True)])
    got = {r["id"]: (r["hi"], r["lo"]) for r in out.collect()}
    hi, lo = brute_rank(values, True, False), brute_rank(values, False, True)
    assert [got[i] for i in range(len(values))] == list(zip(hi, lo))


SALES = [("a", "x", 1, 0.01), ("a", "x", 2, 0.02), ("a", "y", None, None), ("a", "x", 1, 0.01), ("b", None, None, None), (None, "y", 4, 9.0)]


def test_joins_worked_out_by_hand(spark):
    sales = spark.createDataFrame(SALES, "store string, product string, units int, amount double")
    stores = spark.createDataFrame([("a", "Oslo", 7), ("c", "Rome", 8), (None, "nowhere", 9)], "store string, city string, units int")
    products = spark.createDataFrame([("x", 5.0, "other"), ("y", None, "other")], "product string, price double, store string")
    joined = join_fact_dim(sales.drop("units"), stores, "store").select("store", "product", "amount", "city", "units").collect()
    assert sorted(map(tuple, joined), key=repr) == [("a", "x", 0.01, "Oslo", 7)] * 2 + [("a", "x", 0.02, "Oslo", 7), ("a", "y", None, "Oslo", 7)]
    # Columns of a dimension that share a name with the sale's are not taken.
    star = join_star(sales, [(stores, "store", ["city"]), (products, "product", ["price"])]).select("store", "product", "units", "city", "price")
    assert sorted(map(tuple, star.collect()), key=repr) == [("a", "x", 1, "Oslo", 5.0)] * 2 + [("a", "x", 2, "Oslo", 5.0), ("a", "y", None, "Oslo", None)]
    most = lambda rows: attach_scalar(sales.select("units"), rows.agg(F.max("units")).scalar(), "most", default=0).select("most").distinct().collect()
    assert [r[0] for r in most(sales)] == [4] and [r[0] for r in most(sales.limit(0))] == [0]


def test_aggregates_worked_out_by_hand(spark):
    sales = spark.createDataFrame(SALES, "store string, product string, units int, amount double")
    by_store = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}
    assert by_store(agg_sum(sales, ["store"], "units", "n")) == {"a": (4,), "b": (None,), None: (4,)}
    assert by_store(agg_count(sales, ["store"], "n")) == {"a": (4,), "b": (1,), None: (1,)}
    # 0.04 over three amounts.
    assert by_store(agg_avg_money(sales, ["store"], "amount", "mean")) == {"a": (0.01,), "b": (None,), None: (9.0,)}
    assert by_store(agg_max(sales, ["store"], "amount", "most")) == {"a": (0.02,), "b": (None,), None: (9.0,)}
    assert by_store(agg_count_distinct(sales, ["store"], "product", "products", "n")) == {"a": (2, 4), "b": (0, 1), None: (1, 1)}
