"""Physical plan shapes: JVM-only expressions, pruned scans, partitioned rank windows."""

import os
import re

import pytest

from starmart.plans import checks, marts, questions, staging, star, star_queries

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        marts.report_product_sales_query,
        marts.report_customer_sales_query,
        marts.report_time_sales_query,
        marts.report_supplier_sales_query,
        marts.report_product_quality_query,
        questions.top_products,
        questions.sales_trends,
        star_queries.rank_products_by_rating,
        star_queries.category_price_totals,
        checks.star_integrity_check,
        staging.stage_sales_query,
        star.dim_product_query,
        star.fact_sales_query,
        star.product_attribute_drift_query,
        marts.report_seller_sales_query,
        marts.pet_category_sales_query,
        marts.store_monthly_sales_query,
        checks.mart_revenue_reconciliation,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = star_queries.sales_per_customer(spark, folder)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<customer_key:string>"]


def test_mart_ranks_are_bucketed_not_single_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = marts.report_customer_sales_query(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    # The per-row running sum is partitioned by value bucket.
    assert re.search(r"Window \[sum\(_n#\d+L\).*\], \[_b#\d+\]", plan)
    # A window without partitioning names its order first. Such windows only run over the totals of ranges.
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+L? (?:ASC|DESC)", plan)) == {"_b"}
