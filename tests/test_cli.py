"""The command-line jobs, one stage at a time, over the six-row fixture."""

import os

from starmart.cli import run


def test_a_store_can_be_a_database(spark, monkeypatch):
    from starmart.cli import open_store
    from starmart.sources import jdbc

    # A made-up address for the test; nothing is contacted.
    monkeypatch.setenv("SALES_DB_URL", "jdbc:example://db/sales")
    asked = []
    monkeypatch.setattr(jdbc, "read_jdbc_by_text", lambda spark, conn, table, column, cuts: asked.append((table, column, len(cuts))))
    monkeypatch.setattr(jdbc, "read_jdbc", lambda spark, conn, table: asked.append(table))
    store = open_store(spark, "env:SALES_DB", connections=4)
    assert store.conn.url == "jdbc:example://db/sales"
    store.read("dim_store")
    store.read("mock_data")
    assert asked == [("dim_store", "store_key", 3), "mock_data"]
