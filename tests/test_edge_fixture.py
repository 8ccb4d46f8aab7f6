"""The whole refresh over the six-row edge fixture, checked value by value."""

import pytest

from starmart.plans.jobs import refresh_sales_marts_job
from starmart.sources.store import FolderStore
from tests.edge_fixture import extract_frame


@pytest.fixture(scope="module")
def store(spark):
    import tempfile

    s = FolderStore(spark, tempfile.mkdtemp(prefix="starmart-edge-"))
    counts = {r["table_name"]: r["row_count"] for r in refresh_sales_marts_job(extract_frame(spark), s).collect()}
    assert counts["mock_data"] == 6 and counts["fact_sales"] == 6
    assert counts["dim_product"] == 4 and counts["dim_customer"] == 4
    assert counts["dim_date"] == 6  # five dates and the all-NULL row
    return s


def _by(store, table, key):
    return {r[key]: r.asDict() for r in store.read(table).collect()}


def test_product_sales(store):
    m = _by(store, "report_product_sales", "product_name")
    got = {p: (r["total_quantity"], r["total_revenue"], r["sales_count"], r["product_sales_rank"], r["category_revenue"]) for p, r in m.items()}
    assert got == {
        "P1": (5, 50.01, 3, 1, 100.02),
        "P2": (5, 50.01, 1, 1, 100.02),
        "P3": (1, 5.0, 1, 4, 19.0),
        "P4": (2, 14.0, 1, 3, 19.0),
    }
    assert m["P1"]["avg_rating"] == 4.0  # the kept row is the smallest id, not the 99.00 line


def test_product_quality(store):
    m = _by(store, "report_product_quality", "product_name")
    got = {p: (r["highest_rating_rank"], r["lowest_rating_rank"], r["reviews_rank"]) for p, r in m.items()}
    assert got == {"P1": (2, 3, 3), "P2": (3, 2, 1), "P3": (4, 1, 4), "P4": (1, 4, 1)}
    assert {round(r["rating_sales_correlation"], 6) for r in m.values()} == {-0.755929}


def test_customer_sales(store):
    m = _by(store, "report_customer_sales", "customer_first_name")
    got = {c: (r["total_purchases"], r["orders_count"], r["avg_check"], r["customer_revenue_rank"], r["customers_in_country"]) for c, r in m.items()}
    assert got == {
        "ann": (50.01, 2, 25.01, 1, 2),
        "bob": (50.01, 1, 50.01, 1, 2),
        "cy": (19.0, 2, 9.5, 3, 1),
        "dee": (None, 1, None, 4, 1),
    }


def test_time_sales(store):
    rows = sorted(store.read("report_time_sales").collect(), key=lambda r: (r["year"], r["month"]))
    got = [(r["year"], r["month"], r["total_revenue"], r["orders_count"], r["avg_order_amount"], r["previous_month_revenue"], r["revenue_delta"]) for r in rows]
    assert got == [
        (2021, 1, 50.01, 2, 25.01, 0.0, 50.01),
        (2021, 3, 50.01, 2, 50.01, 50.01, 0.0),
        (2022, 1, 5.0, 1, 5.0, 50.01, -45.01),
    ]


def test_store_sales(store):
    m = _by(store, "report_store_sales", "store_name")
    got = {s: (r["total_revenue"], r["orders_count"], r["avg_check"], r["store_revenue_rank"], r["city_country_revenue"]) for s, r in m.items()}
    assert got == {
        "T1": (50.01, 2, 25.01, 1, 100.02),
        "T2": (50.01, 2, 50.01, 1, 100.02),
        "T3": (19.0, 2, 9.5, 3, 19.0),
    }


def test_supplier_sales(store):
    m = _by(store, "report_supplier_sales", "supplier_name")
    got = {s: (r["total_revenue"], r["products_count"], r["avg_product_price"], r["supplier_revenue_rank"], r["supplier_country_revenue"]) for s, r in m.items()}
    assert got == {"U1": (100.02, 2, 17.5, 1, 119.02), "U2": (19.0, 2, 6.0, 2, 119.02)}


def test_star_invariants(store):
    fact = store.read("fact_sales")
    for dim, key in (("dim_customer", "customer_key"), ("dim_product", "product_key"), ("dim_store", "store_key"), ("dim_supplier", "supplier_key"), ("dim_seller", "seller_key")):
        keys = store.read(dim).select(key)
        assert keys.count() == keys.distinct().count()
        assert fact.join(keys, key, "left_anti").count() == 0
    assert fact.where("date_key is null").count() == 1
