"""Checks on a published star schema and its marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total, total_value
from starmart.plans.marts import published_star, sales_marts

# Fact key columns and the dimension role each resolves against.
FACT_KEYS = (
    ("customer_key", "customer"),
    ("seller_key", "seller"),
    ("product_key", "product"),
    ("store_key", "store"),
    ("supplier_key", "supplier"),
    ("date_key", "date"),
)


def _check(table: str, check: str, failing: DataFrame) -> DataFrame:
    return failing.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.coalesce(F.col("_failing"), F.lit(0)).cast("bigint").alias("failing_rows"),
    )


def duplicate_keys(dim: DataFrame, key: str) -> DataFrame:
    """Key values that appear on more than one row."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).alias("_failing"))


def orphan_rows(rows: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``key`` has no dimension row.

    The rows are reduced to distinct keys with counts first (a hot key is
    combined per task), and only the distinct keys meet the dimension.
    """
    dim_key = dim_key or key
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    keys = dim.select(F.col(dim_key).alias("_dk")).where(F.col("_dk").isNotNull())
    missing = per_key.join(keys, per_key[key] == keys["_dk"], "left_anti")
    return missing.agg(F.sum("_rows").alias("_failing"))


def key_usage(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (key column, key value), NULL values included, in one pass.

    Each row is expanded into one (column, value) pair per key column and
    the pairs are counted with map-side combining, so a hot key value
    leaves each task as a single partial count.
    """
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(k).alias("column"), F.col(k).cast("string").alias("value")) for k in keys]
        )
    )
    return (
        rows.select(pairs.alias("_p"))
        .select("_p.column", "_p.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def star_integrity(star: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """Duplicate dimension keys, orphan and NULL fact keys, orphan product suppliers.

    ``star`` maps roles to frames and ``names`` roles to the table names
    reported. The fact is read once: its key values are counted per column
    and resolved against all dimensions in a single join.
    """
    fact = star["fact"]
    checks = []
    for role, key in (
        ("product", "product_key"),
        ("customer", "customer_key"),
        ("date", "date_key"),
        ("store", "store_key"),
        ("supplier", "supplier_key"),
        ("seller", "seller_key"),
    ):
        checks.append(_check(names[role], "duplicate_key", duplicate_keys(star[role], key)))

    usage = key_usage(fact, [k for k, _ in FACT_KEYS])
    known = None
    for key, role in FACT_KEYS:
        dim_keys = (
            star[role]
            .select(F.lit(key).alias("column"), F.col(key).cast("string").alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
        )
        known = dim_keys if known is None else known.unionByName(dim_keys)
    resolved = usage.join(known.withColumn("_known", F.lit(True)), ["column", "value"], "left")
    sums = []
    for key, _ in FACT_KEYS:
        this = F.col("column") == key
        sums.append(F.sum(F.when(this & F.col("value").isNull(), F.col("_rows"))).alias(f"null_{key}"))
        sums.append(
            F.sum(F.when(this & F.col("value").isNotNull() & F.col("_known").isNull(), F.col("_rows"))).alias(
                f"orphan_{key}"
            )
        )
    summary = resolved.agg(*sums)
    fact_checks = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(names["fact"]).alias("table_name"),
                    F.lit(check).alias("check_name"),
                    F.coalesce(F.col(check), F.lit(0)).cast("bigint").alias("failing_rows"),
                )
                for key, _ in FACT_KEYS
                for check in (f"orphan_{key}", f"null_{key}")
            ]
        )
    )
    checks.append(summary.select(fact_checks.alias("_c")).select("_c.*"))
    checks.append(
        _check(
            names["product"],
            "orphan_supplier_key",
            orphan_rows(star["product"], "supplier_key", star["supplier"]),
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def star_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity of the published star tables."""
    star = published_star(spark, source_dir)
    return star_integrity(star, {role: f"star_{role}" for role in star})


def revenue_reconciliation(star: dict[str, DataFrame]) -> DataFrame:
    """Per mart: its revenue, the revenue of the fact rows it covers, all fact revenue.

    The first figure is the sum of the revenue column of the mart itself, as
    the reporting job builds it. The second comes from the fact alone: rows
    whose keys have a row in the dimensions that the mart joins. A mart that
    counts a sale twice or loses one shows in the difference.
    """
    fact = star["fact"]
    covered = {
        "report_product_sales": ("product",),
        "report_customer_sales": ("customer",),
        "report_time_sales": ("date",),
        "report_store_sales": ("store",),
        "report_supplier_sales": ("product", "supplier"),
        "report_product_quality": ("product",),
    }
    fact_revenue = fact.agg(total_value(total("sale_total_price"))).scalar()
    rows = []
    for name, mart in sales_marts(star).items():
        kept = fact
        for role in covered[name]:
            kept = kept.join(star[role].select(f"{role}_key"), f"{role}_key", "left_semi")
        column = "total_purchases" if name == "report_customer_sales" else "total_revenue"
        rows.append(
            mart.agg(total_value(total(column)).alias("mart_revenue")).select(
                F.lit(name).alias("mart_name"),
                "mart_revenue",
                kept.agg(total_value(total("sale_total_price"))).scalar().alias("covered_revenue"),
                fact_revenue.alias("fact_revenue"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def mart_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue reconciliation of the six marts built from the published star."""
    return revenue_reconciliation(published_star(spark, source_dir))
