"""DuckDB reference SQL for the star integrity check and revenue reconciliation."""

from starmart.plans.sql_text import exact

_DIMS = (
    ("star_product", "product_key"),
    ("star_customer", "customer_key"),
    ("star_date", "date_key"),
    ("star_store", "store_key"),
    ("star_supplier", "supplier_key"),
    ("star_seller", "seller_key"),
)
_FACT_KEYS = (
    ("customer_key", "star_customer"),
    ("seller_key", "star_seller"),
    ("product_key", "star_product"),
    ("store_key", "star_store"),
    ("supplier_key", "star_supplier"),
    ("date_key", "star_date"),
)


def _orphans(rows: str, key: str, dim: str, dim_key: str) -> str:
    return (
        f"(select count(*) from {rows} r where r.{key} is not null and not exists "
        f"(select 1 from {dim} d where d.{dim_key} = r.{key}))"
    )


STAR_INTEGRITY_CHECK_SQL = "\nunion all\n".join(
    [
        f"select '{t}' as table_name, 'duplicate_key' as check_name, cast(count(*) as bigint) as failing_rows "
        f"from (select {k} from {t} group by {k} having count(*) > 1)"
        for t, k in _DIMS
    ]
    + [
        f"select 'star_fact', 'orphan_{k}', cast({_orphans('star_fact', k, d, k)} as bigint)"
        for k, d in _FACT_KEYS
    ]
    + [
        f"select 'star_fact', 'null_{k}', cast((select count(*) from star_fact where {k} is null) as bigint)"
        for k, _ in _FACT_KEYS
    ]
    + [
        "select 'star_product', 'orphan_supplier_key', "
        f"cast({_orphans('star_product', 'supplier_key', 'star_supplier', 'supplier_key')} as bigint)"
    ]
)


def _covered(*joins: tuple[str, str]) -> str:
    where = " and ".join(f"exists (select 1 from {d} x where x.{k} = f.{k})" for d, k in joins)
    return f"(select cast(sum({exact('f.sale_total_price')}) as double) from star_fact f where {where})"


def _reconcile(name: str, mart_sql: str, column: str, covered: str) -> str:
    return (
        f"select '{name}' as mart_name, "
        f"(select cast(sum({exact(column)}) as double) from ({mart_sql})) as mart_revenue, "
        f"{covered} as covered_revenue, "
        f"(select cast(sum({exact('sale_total_price')}) as double) from star_fact) as fact_revenue"
    )


def _reconciliation_sql() -> str:
    from starmart.plans.marts_sql import (
        CUSTOMER_TOTALS_SQL,
        MONTHLY_TOTALS_SQL,
        PRODUCT_TOTALS_SQL,
        STORE_TOTALS_SQL,
        SUPPLIER_TOTALS_SQL,
    )

    return "\nunion all\n".join(
        [
            _reconcile("report_product_sales", PRODUCT_TOTALS_SQL, "total_revenue",
                       _covered(("star_product", "product_key"))),
            _reconcile("report_customer_sales", CUSTOMER_TOTALS_SQL, "total_purchases",
                       _covered(("star_customer", "customer_key"))),
            _reconcile("report_time_sales", MONTHLY_TOTALS_SQL, "total_revenue",
                       _covered(("star_date", "date_key"))),
            _reconcile("report_store_sales", STORE_TOTALS_SQL, "total_revenue",
                       _covered(("star_store", "store_key"))),
            _reconcile("report_supplier_sales", SUPPLIER_TOTALS_SQL, "total_revenue",
                       _covered(("star_supplier", "supplier_key"), ("star_product", "product_key"))),
            _reconcile("report_product_quality", PRODUCT_TOTALS_SQL, "total_revenue",
                       _covered(("star_product", "product_key"))),
        ]
    )


MART_REVENUE_RECONCILIATION_SQL = _reconciliation_sql()
