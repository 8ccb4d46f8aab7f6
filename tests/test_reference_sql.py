"""Every published query against its DuckDB reference SQL, on two data sets:
the sf0.01 tables and the small tables with NULLs, repeated rows and keys."""

import os

import pytest

from starmart.plans import (
    checks,
    checks_sql,
    customer_returns,
    customers,
    customers_sql,
    event_funnel,
    events_sql,
    jobs,
    jobs_sql,
    marts,
    marts_sql,
    questions,
    questions_sql,
    sale_statistics,
    sale_statistics_sql,
    seasonality,
    seasonality_sql,
    staging,
    staging_sql,
    star,
    star_queries,
    star_queries_sql,
    star_sql,
)
from tests.helpers import assert_matches_sql, duckdb_over

CASES = [
    (jobs.row_counts_query, jobs_sql.ROW_COUNTS_SQL),
    (jobs.publish_fact_by_year_query, jobs_sql.PUBLISHED_FACT_BY_YEAR_SQL),
    (jobs.load_sales_extract_query, jobs_sql.LOADED_STAGING_SQL),
    (jobs.build_star_schema_query, jobs_sql.STAR_ROW_COUNTS_SQL),
    (jobs.build_sales_marts_query, jobs_sql.SALES_MARTS_ROW_COUNTS_SQL),
    (checks.star_integrity_check, checks_sql.STAR_INTEGRITY_CHECK_SQL),
    (checks.mart_revenue_reconciliation, checks_sql.MART_REVENUE_RECONCILIATION_SQL),
    (marts.report_product_sales_query, marts_sql.REPORT_PRODUCT_SALES_SQL),
    (marts.report_customer_sales_query, marts_sql.REPORT_CUSTOMER_SALES_SQL),
    (marts.report_time_sales_query, marts_sql.REPORT_TIME_SALES_SQL),
    (marts.report_store_sales_query, marts_sql.REPORT_STORE_SALES_SQL),
    (marts.report_supplier_sales_query, marts_sql.REPORT_SUPPLIER_SALES_SQL),
    (marts.report_product_quality_query, marts_sql.REPORT_PRODUCT_QUALITY_SQL),
    (marts.report_seller_sales_query, marts_sql.REPORT_SELLER_SALES_SQL),
    (marts.pet_category_sales_query, marts_sql.PET_CATEGORY_SALES_SQL),
    (marts.store_monthly_sales_query, marts_sql.STORE_MONTHLY_SALES_SQL),
    (star_queries.join_fact_product, star_queries_sql.JOIN_FACT_PRODUCT_SQL),
    (star_queries.join_sale_supplier_price, star_queries_sql.JOIN_SALE_SUPPLIER_PRICE_SQL),
    (star_queries.mean_sale_total_on_rows, star_queries_sql.MEAN_SALE_TOTAL_ON_ROWS_SQL),
    (star_queries.units_by_store_supplier, star_queries_sql.UNITS_BY_STORE_SUPPLIER_SQL),
    (star_queries.sales_per_customer, star_queries_sql.SALES_PER_CUSTOMER_SQL),
    (star_queries.average_check_per_store, star_queries_sql.AVERAGE_CHECK_PER_STORE_SQL),
    (star_queries.largest_sale_per_customer, star_queries_sql.LARGEST_SALE_PER_CUSTOMER_SQL),
    (star_queries.products_per_supplier, star_queries_sql.PRODUCTS_PER_SUPPLIER_SQL),
    (star_queries.quantity_total_correlation, star_queries_sql.QUANTITY_TOTAL_CORRELATION_SQL),
    (star_queries.average_price_per_category, star_queries_sql.AVERAGE_PRICE_PER_CATEGORY_SQL),
    (star_queries.rating_or_zero, star_queries_sql.RATING_OR_ZERO_SQL),
    (star_queries.rank_products_by_reviews, star_queries_sql.RANK_PRODUCTS_BY_REVIEWS_SQL),
    (star_queries.rank_products_by_rating, star_queries_sql.RANK_PRODUCTS_BY_RATING_SQL),
    (star_queries.category_price_totals, star_queries_sql.CATEGORY_PRICE_TOTALS_SQL),
    (star_queries.customers_per_country_on_rows, star_queries_sql.CUSTOMERS_PER_COUNTRY_ON_ROWS_SQL),
    (star_queries.previous_day_revenue, star_queries_sql.PREVIOUS_DAY_REVENUE_SQL),
    (star_queries.day_over_day_change, star_queries_sql.DAY_OVER_DAY_CHANGE_SQL),
    (star_queries.most_expensive_products, star_queries_sql.MOST_EXPENSIVE_PRODUCTS_SQL),
    (questions.top_products, questions_sql.TOP_PRODUCTS_SQL),
    (questions.revenue_by_category, questions_sql.REVENUE_BY_CATEGORY_SQL),
    (questions.product_ratings, questions_sql.PRODUCT_RATINGS_SQL),
    (questions.top_customers, questions_sql.TOP_CUSTOMERS_SQL),
    (questions.customers_by_country, questions_sql.CUSTOMERS_BY_COUNTRY_SQL),
    (questions.customer_avg_check, questions_sql.CUSTOMER_AVG_CHECK_SQL),
    (questions.rating_extremes, questions_sql.RATING_EXTREMES_SQL),
    (questions.rating_sales_correlation, questions_sql.RATING_SALES_CORRELATION_ONLY_SQL),
    (questions.most_reviewed, questions_sql.MOST_REVIEWED_SQL),
    (questions.sales_trends, questions_sql.SALES_TRENDS_SQL),
    (questions.period_comparison, questions_sql.PERIOD_COMPARISON_SQL),
    (questions.monthly_avg_order, questions_sql.MONTHLY_AVG_ORDER_SQL),
    (questions.top_stores, questions_sql.TOP_STORES_SQL),
    (questions.sales_by_city_country, questions_sql.SALES_BY_CITY_COUNTRY_SQL),
    (questions.store_avg_check, questions_sql.STORE_AVG_CHECK_SQL),
    (questions.top_suppliers, questions_sql.TOP_SUPPLIERS_SQL),
    (questions.supplier_avg_price, questions_sql.SUPPLIER_AVG_PRICE_SQL),
    (questions.sales_by_supplier_country, questions_sql.SALES_BY_SUPPLIER_COUNTRY_SQL),
    (staging.cast_columns_query, staging_sql.CAST_COLUMNS_SQL),
    (staging.parse_dates_query, staging_sql.PARSE_DATES_SQL),
    (staging.project_rename_query, staging_sql.PROJECT_RENAME_SQL),
    (staging.derive_columns_query, staging_sql.DERIVE_COLUMNS_SQL),
    (staging.stage_sales_query, staging_sql.STAGE_SALES_SQL),
    (staging.staging_cast_failures_query, staging_sql.STAGING_CAST_FAILURES_SQL),
    (star.surrogate_key_query, star_sql.SURROGATE_KEY_SQL),
    (star.assign_keys_query, star_sql.ASSIGN_KEYS_SQL),
    (star.date_key_query, star_sql.DATE_KEY_SQL),
    (star.date_parts_query, star_sql.DATE_PARTS_SQL),
    (star.dedup_by_key_query, star_sql.DEDUP_BY_KEY_SQL),
    (star.dim_customer_query, star_sql.DIM_CUSTOMER_SQL),
    (star.dim_seller_query, star_sql.DIM_SELLER_SQL),
    (star.dim_supplier_query, star_sql.DIM_SUPPLIER_SQL),
    (star.dim_product_query, star_sql.DIM_PRODUCT_SQL),
    (star.dim_store_query, star_sql.DIM_STORE_SQL),
    (star.dim_date_query, star_sql.DIM_DATE_SQL),
    (star.fact_sales_query, star_sql.FACT_SALES_SQL),
    (star.product_attribute_drift_query, star_sql.PRODUCT_ATTRIBUTE_DRIFT_SQL),
    (star.build_product_history_query, star_sql.PRODUCT_HISTORY_SQL),
    (staging.quarantine_sales_lines_query, staging_sql.QUARANTINED_LINES_SQL),
    (customers.customer_segments_query, customers_sql.CUSTOMER_SEGMENTS_SQL),
    (customers.unify_customers_query, customers_sql.UNIFY_CUSTOMERS_SQL),
    (seasonality.sales_seasonality_query, seasonality_sql.SALES_SEASONALITY_SQL),
    (event_funnel.event_funnel_query, events_sql.EVENT_FUNNEL_SQL),
    (customer_returns.customer_return_curve_query, customers_sql.CUSTOMER_RETURN_CURVE_SQL),
    (sale_statistics.sale_quantiles_query, sale_statistics_sql.SALE_QUANTILES_SQL),
    (sale_statistics.price_response_query, sale_statistics_sql.PRICE_RESPONSE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, tables, query, sql):
    folder, con = tables
    assert_matches_sql(query(spark, folder), con, sql)


def test_refresh_row_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_matches_sql(jobs.refresh_sales_marts_query(spark, folder), duckdb_over(folder), jobs_sql.REFRESH_ROW_COUNTS_SQL)


@pytest.mark.parametrize(
    "query,sql",
    [
        (marts.report_customer_sales_query, marts_sql.REPORT_CUSTOMER_SALES_SQL),
        (marts.report_product_quality_query, marts_sql.REPORT_PRODUCT_QUALITY_SQL),
        (checks.mart_revenue_reconciliation, checks_sql.MART_REVENUE_RECONCILIATION_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_results_do_not_depend_on_adaptive_execution(spark, data_root, query, sql):
    folder = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert_matches_sql(query(spark, folder), duckdb_over(folder), sql)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
