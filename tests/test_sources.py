"""CSV round trips, store replacement rules and JDBC option sets."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import staging
from starmart.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from starmart.session import materialize
from starmart.sources.jdbc import (
    UNSORTED_MERGE_TREE,
    JdbcConnection,
    read_options,
    recreate_options,
    truncate_options,
)
from starmart.sources.store import FolderStore, SchemaMismatch, publish


def _row(**values):
    row = dict.fromkeys(EXTRACT_COLUMNS)
    row.update(values)
    return tuple(row[c] for c in EXTRACT_COLUMNS)


def test_store_checks_schema_before_replacing(spark, scratch):
    store = FolderStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(SchemaMismatch):
        store.write("t", spark.createDataFrame([("x",)], "other string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]


def test_publish_counts_what_was_written_and_replaces(spark, scratch):
    store = FolderStore(spark, scratch)
    t = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    counts = {r["table_name"]: r["row_count"] for r in publish(store, {"a": t, "b": t.where("k = 1")}).collect()}
    assert counts == {"a": 3, "b": 2}
    counts = {r["table_name"]: r["row_count"] for r in publish(store, {"a": t.limit(1)}).collect()}
    assert counts == {"a": 1}


def test_fact_by_year_partitions(spark, scratch):
    from starmart.plans.jobs import publish_fact_by_year

    fact = spark.createDataFrame([(1, 20210105), (2, 20220101), (3, None), (3, None)], "source_sale_id bigint, date_key bigint")
    folder = os.path.join(scratch, "fact")
    back = publish_fact_by_year(fact, folder)
    years = sorted(d for d in os.listdir(folder) if d.startswith("sale_year="))
    assert years == ["sale_year=2021", "sale_year=2022", "sale_year=__HIVE_DEFAULT_PARTITION__"]
    assert sorted((r[0], r[2]) for r in back.collect() if r[2] is not None) == [(1, 2021), (2, 2022)]
    assert back.where(F.col("sale_year").isNull()).count() == 2
    assert back.where("sale_year = 2021").count() == 1


def test_jdbc_options(monkeypatch):
    opts = read_options("t", partition_column="id", lower_bound=0, upper_bound=100, num_partitions=4)
    assert opts["numPartitions"] == "4" and opts["partitionColumn"] == "id"
    with pytest.raises(ValueError):
        read_options("t", partition_column="id")
    assert truncate_options("t")["truncate"] == "true"
    rec = recreate_options("r", UNSORTED_MERGE_TREE)
    assert rec["createTableOptions"] == "ENGINE = MergeTree() ORDER BY tuple()" and rec["batchsize"] == "10000"
    monkeypatch.delenv("REPORTING_DB_URL", raising=False)
    with pytest.raises(KeyError):
        JdbcConnection.from_env("REPORTING_DB")
    # A made-up connection for the test; nothing is contacted.
    monkeypatch.setenv("REPORTING_DB_URL", "jdbc:example://db/reports")
    monkeypatch.setenv("REPORTING_DB_USER", "reader")
    conn = JdbcConnection.from_env("REPORTING_DB")
    assert conn.options() == {"url": "jdbc:example://db/reports", "user": "reader"}


def test_text_key_ranges_hold_every_row_once():
    import duckdb

    from starmart.sources.jdbc import hex_cuts, range_predicates

    con = duckdb.connect()
    con.execute("create table t as select sha256(cast(i as varchar)) as k from range(1000) r(i)")
    con.execute("insert into t values (null), (''), ('o''clock'), ('ffff'), ('0'), ('80'), ('ü')")
    for cuts in (hex_cuts(1), hex_cuts(7), hex_cuts(300), ["o'clock", "80", "80"]):
        found = [con.execute(f"select count(*) from t where {p}").fetchone()[0] for p in range_predicates("k", cuts)]
        assert sum(found) == 1007 and len(found) == len(set(cuts)) + 1
    assert max(con.execute(f"select count(*) from t where {p}").fetchone()[0] for p in range_predicates("k", hex_cuts(4))) < 300


def test_concurrent_publish_fails_loudly_and_keeps_the_old_table(spark, scratch):
    store = FolderStore(spark, scratch)
    store.write("b", spark.createDataFrame([(1, "kept")], "k int, v string"))
    tables = {
        "a": spark.createDataFrame([(1,), (2,)], "k int"),
        "b": spark.createDataFrame([("x",)], "other string"),
        "c": spark.createDataFrame([(3,)], "k int"),
    }
    with pytest.raises(SchemaMismatch):
        publish(store, tables, concurrency=3)
    assert [tuple(r) for r in store.read("b").collect()] == [(1, "kept")]
    assert store.read("a").count() == 2 and store.read("c").count() == 1


def test_jdbc_truncate_checks_schema_before_writing(spark, monkeypatch):
    from pyspark.sql.types import LongType, StructField, StructType

    import starmart.sources.jdbc as jdbc

    # A made-up connection; the stubbed lookup answers for the database.
    conn = jdbc.JdbcConnection(url="jdbc:example://db/warehouse", user="writer")
    stored = StructType([StructField("customer_key", LongType())])
    monkeypatch.setattr(jdbc, "existing_schema", lambda *_: stored)
    df = spark.createDataFrame([("k1",)], "customer_key string")
    with pytest.raises(SchemaMismatch):
        jdbc.write_jdbc_truncate(df, conn, "dim_customer")


def test_jdbc_store_routes_writes(spark, monkeypatch):
    import starmart.sources.jdbc as jdbc

    calls = []
    monkeypatch.setattr(jdbc, "write_jdbc_truncate", lambda df, conn, name, **kw: calls.append(("truncate", name, kw)))
    monkeypatch.setattr(jdbc, "write_jdbc_recreate", lambda df, conn, name, **kw: calls.append(("recreate", name, kw)))
    conn = jdbc.JdbcConnection(url="jdbc:example://db/reports")
    df = spark.createDataFrame([(1,)], "k int")
    jdbc.JdbcStore(spark, conn).write("fact_sales", df)
    jdbc.JdbcStore(spark, conn, recreate=True, table_options=jdbc.UNSORTED_MERGE_TREE).write("report_time_sales", df)
    assert calls[0][:2] == ("truncate", "fact_sales")
    assert calls[1][:2] == ("recreate", "report_time_sales")
    assert calls[1][2]["table_options"] == "ENGINE = MergeTree() ORDER BY tuple()" and calls[1][2]["batch_size"] == 10_000


def test_report_job_replaces_a_mart_of_another_layout(spark, scratch):
    from starmart.sources.store import FolderStore, SchemaMismatch, publish

    store = FolderStore(spark, scratch)
    publish(store, {"m": spark.range(3)})
    other = spark.range(2).selectExpr("cast(id as string) as name")
    with pytest.raises(SchemaMismatch):
        publish(store, {"m": other})
    publish(store, {"m": other}, recreate=True)
    assert store.read("m").columns == ["name"]


def test_only_lines_that_share_a_hash_are_grouped_by_their_text(spark, scratch, monkeypatch):
    written = {}
    monkeypatch.setattr(staging, "materialize", lambda df, purpose: written.setdefault(purpose, materialize(df, purpose)))
    good = {"sale_date": "1/2/2021", "sale_quantity": "1", "sale_total_price": "2.5"}
    # Lines made up for the test: 20 different ones, one of them three times, and one twice that has no date.
    rows = [_row(id=str(i), **good) for i in range(20)] + [_row(id="7", **good)] * 2 + [_row(id="x", **good | {"sale_date": None})] * 2
    store = FolderStore(spark, scratch)
    got = staging.quarantine_sales_lines_job(spark.createDataFrame(rows, EXTRACT_SCHEMA), store).select("id", "reasons").collect()
    assert sorted(map(tuple, got)) == [("7", "repeat"), ("7", "repeat"), ("x", "sale_date"), ("x", "sale_date,repeat")]
    assert store.read(staging.STAGING_TABLE).count() == 20
    assert written["lines"].count() == 2
