"""DuckDB reference SQL for the publishing jobs' reports."""

from starmart.plans.marts_sql import (
    REPORT_CUSTOMER_SALES_SQL,
    REPORT_PRODUCT_QUALITY_SQL,
    REPORT_PRODUCT_SALES_SQL,
    REPORT_STORE_SALES_SQL,
    REPORT_SUPPLIER_SALES_SQL,
    REPORT_TIME_SALES_SQL,
)
from starmart.plans.staging_sql import STAGE_SALES_SQL

SOURCE_TABLE_NAMES = (
    "sales_extract",
    "star_fact",
    "star_customer",
    "star_product",
    "star_store",
    "star_supplier",
    "star_seller",
    "star_date",
)

ROW_COUNTS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, cast(count(*) as bigint) as row_count from {t}" for t in SOURCE_TABLE_NAMES
)

PUBLISHED_FACT_BY_YEAR_SQL = """
select *, cast(date_key // 10000 as integer) as sale_year from star_fact
"""

SALES_MARTS_ROW_COUNTS_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, cast(count(*) as bigint) as row_count from ({sql})"
    for name, sql in (
        ("report_product_sales", REPORT_PRODUCT_SALES_SQL),
        ("report_customer_sales", REPORT_CUSTOMER_SALES_SQL),
        ("report_time_sales", REPORT_TIME_SALES_SQL),
        ("report_store_sales", REPORT_STORE_SALES_SQL),
        ("report_supplier_sales", REPORT_SUPPLIER_SALES_SQL),
        ("report_product_quality", REPORT_PRODUCT_QUALITY_SQL),
    )
)

LOADED_STAGING_SQL = STAGE_SALES_SQL


def _count(name: str, sql: str) -> str:
    return f"select '{name}' as table_name, cast(count(*) as bigint) as row_count from ({sql})"


def _star_row_counts_sql() -> str:
    from starmart.plans import star_sql

    return "\nunion all\n".join(
        _count(name, sql)
        for name, sql in (
            ("dim_customer", star_sql.DIM_CUSTOMER_SQL),
            ("dim_seller", star_sql.DIM_SELLER_SQL),
            ("dim_supplier", star_sql.DIM_SUPPLIER_SQL),
            ("dim_product", star_sql.DIM_PRODUCT_SQL),
            ("dim_store", star_sql.DIM_STORE_SQL),
            ("dim_date", star_sql.DIM_DATE_SQL),
            ("fact_sales", star_sql.FACT_SALES_SQL),
        )
    )


STAR_ROW_COUNTS_SQL = _star_row_counts_sql()


def _refreshed_mart_counts_sql() -> str:
    """Mart row counts when the marts are built from the modelled star tables."""
    from starmart.plans import star_sql

    star = (
        f"with star_fact as ({star_sql.FACT_SALES_SQL}), "
        f"star_product as ({star_sql.DIM_PRODUCT_SQL}), "
        f"star_customer as ({star_sql.DIM_CUSTOMER_SQL}), "
        f"star_date as ({star_sql.DIM_DATE_SQL}), "
        f"star_store as ({star_sql.DIM_STORE_SQL}), "
        f"star_supplier as ({star_sql.DIM_SUPPLIER_SQL})\n"
    )
    return star + "select * from (" + SALES_MARTS_ROW_COUNTS_SQL + ")"


REFRESH_ROW_COUNTS_SQL = (
    _count("mock_data", STAGE_SALES_SQL)
    + "\nunion all\n"
    + STAR_ROW_COUNTS_SQL
    + "\nunion all\nselect * from ("
    + _refreshed_mart_counts_sql()
    + ")"
)
