"""Integrity and reconciliation checks on small star tables with planted problems."""

from starmart.plans.checks import revenue_reconciliation, star_integrity

FACT = "source_sale_id bigint, customer_key string, seller_key string, product_key string, store_key string, supplier_key string, date_key bigint, sale_quantity int, sale_total_price double"


def _star(spark):
    # Made-up keys: c9, p9 and s9 have no dimension row; one fact row has no date.
    fact = spark.createDataFrame(
        [
            (1, "c1", "v1", "p1", "t1", "s1", 20210101, 1, 10.005),
            (2, "c1", "v1", "p2", "t1", "s1", 20210102, 1, 20.0),
            (3, "c9", "v1", "p1", "t1", "s9", None, 2, 5.0),
            (4, "c2", "v1", "p9", "t1", "s1", 20210101, 1, None),
            (4, "c2", "v1", "p9", "t1", "s1", 20210101, 1, 1.25),
        ],
        FACT,
    )
    return {
        "fact": fact,
        "customer": spark.createDataFrame(
            [("c1", "A", "B", "a@x", "US"), ("c2", "C", "D", "c@x", "FR"), ("c2", "C", "D", "c@x", "FR")],
            "customer_key string, customer_first_name string, customer_last_name string, customer_email string, customer_country string",
        ),
        "seller": spark.createDataFrame([("v1",)], "seller_key string"),
        "product": spark.createDataFrame(
            [("p1", "s1", 10.0, "P", "toys", 4.0, 3), ("p2", "s7", 20.0, "Q", "food", None, None)],
            "product_key string, supplier_key string, product_price double, product_name string, product_category string, product_rating double, product_reviews int",
        ),
        "store": spark.createDataFrame([("t1", "T", "Oslo", "NO")], "store_key string, store_name string, store_city string, store_country string"),
        "supplier": spark.createDataFrame([("s1", "S", "Rome", "IT")], "supplier_key string, supplier_name string, supplier_city string, supplier_country string"),
        "date": spark.createDataFrame([(20210101, 2021, 1), (20210102, 2021, 1), (None, None, None)], "date_key bigint, year int, month int"),
    }


def test_integrity_counts_planted_problems(spark):
    star = _star(spark)
    names = {role: f"star_{role}" for role in star}
    got = {(r["table_name"], r["check_name"]): r["failing_rows"] for r in star_integrity(star, names).collect()}
    assert got[("star_customer", "duplicate_key")] == 1
    assert got[("star_fact", "orphan_customer_key")] == 1
    assert got[("star_fact", "orphan_product_key")] == 2
    assert got[("star_fact", "orphan_supplier_key")] == 1
    assert got[("star_fact", "null_date_key")] == 1
    assert got[("star_fact", "orphan_date_key")] == 0
    assert got[("star_product", "orphan_supplier_key")] == 1
    assert len(got) == 19


def test_reconciliation_separates_unmatched_revenue(spark):
    star = _star(spark)
    got = {r["mart_name"]: (r["mart_revenue"], r["covered_revenue"], r["fact_revenue"]) for r in revenue_reconciliation(star).collect()}
    assert got["report_product_sales"] == (35.01, 35.005, 36.255)
    # The customer dimension holds c2 twice, so its mart counts 1.25 twice and the check shows it.
    assert got["report_customer_sales"] == (32.51, 31.255, 36.255)
    assert got["report_time_sales"] == (31.26, 31.255, 36.255)
    assert got["report_supplier_sales"] == (30.01, 30.005, 36.255)


def test_one_huge_amount_is_neither_lost_nor_fatal(spark):
    star = _star(spark)
    star["fact"] = star["fact"].union(spark.createDataFrame([(5, "c1", "v1", "p1", "t1", "s1", 20210101, 1, 1e30)], FACT))
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            got = {r["mart_name"]: r for r in revenue_reconciliation(star).collect()}
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert all(r["mart_revenue"] == r["covered_revenue"] == 1e30 for n, r in got.items() if n != "report_customer_sales")


def test_mean_price_keeps_all_decimals(spark):
    from starmart.plans.marts import report_supplier_sales

    star = _star(spark)
    product = star["product"].replace(10.0, 1.0049999, "product_price").where("product_key = 'p1'")
    assert [r["avg_product_price"] for r in report_supplier_sales(star["fact"], star["supplier"], product).collect()] == [1.0]
