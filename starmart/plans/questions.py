"""Business questions answered from the sales marts.

Top-N answers rank only the rows they return. That is exact: every row
with a strictly better measure sorts ahead of a top-N row, so it is inside
the same N rows, and the rank of a top-N row counts only those. Spark plans
``orderBy(...).limit(n)`` as a distributed top-k, so no global sort or
single-task window over all rows is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import merged_total, r2_total, total
from starmart.plans import marts
from starmart.plans.marts import published_star
from starmart.session import materialize


def top_ranked(df: DataFrame, measure: str, key: str, n: int, rank_name: str) -> DataFrame:
    """The first ``n`` rows by ``measure`` descending (NULLs last), then ``key``,
    with their rank over the whole table."""
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    # A window over at most n rows.
    return top.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(measure).desc_nulls_last())).cast("bigint"))


def _sorted_top(df: DataFrame, rank_name: str, key: str) -> DataFrame:
    return df.orderBy(F.col(rank_name).asc(), F.col(key).asc())


# -- products ---------------------------------------------------------------


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by units."""
    s = published_star(spark, source_dir)
    totals = marts.product_totals(s["fact"], s["product"])
    top = top_ranked(totals, "total_quantity", "product_key", n, "product_sales_rank")
    return _sorted_top(top, "product_sales_rank", "product_key").select(
        "product_key", "product_name", "product_category", "total_quantity", "total_revenue", "product_sales_rank"
    )


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and number of products with sales per product category."""
    s = published_star(spark, source_dir)
    totals = marts.product_totals(s["fact"], s["product"])
    return totals.groupBy("product_category").agg(
        r2_total(total("total_revenue")).alias("category_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("products_count"),
    )


def product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating and review count of every product with sales."""
    s = published_star(spark, source_dir)
    totals = marts.product_totals(s["fact"], s["product"])
    return totals.select("product_key", "product_name", "avg_rating", "reviews_count")


def rating_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked first by highest or by lowest rating (unrated rank lowest)."""
    s = published_star(spark, source_dir)
    rated = materialize(
        marts.product_totals(s["fact"], s["product"]).select("product_key", "product_name", "avg_rating")
    )
    rating = F.col("avg_rating")
    ends = rated.agg(
        F.struct(F.max(rating).alias("best"), F.min(rating).alias("worst"), F.count(rating).alias("rated"), F.count("*").alias("n"))
    ).scalar()
    at = rated.withColumn("_c", ends)
    held = at.agg(
        F.struct(
            F.count_if(rating == F.col("_c.best")).alias("at_best"), F.count_if(rating == F.col("_c.worst")).alias("at_worst")
        )
    ).scalar()
    at = at.withColumn("_h", held)
    unrated = F.col("_c.n") - F.col("_c.rated")
    highest = (
        F.when(rating == F.col("_c.best"), 1)
        .when(rating.isNull(), 1 + F.col("_c.rated"))
        .otherwise(1 + F.col("_c.rated") - F.col("_h.at_worst"))
    )
    lowest = (
        F.when(rating.isNull(), 1)
        .when(rating == F.col("_c.worst"), 1 + unrated)
        .otherwise(1 + F.col("_c.n") - F.col("_h.at_best"))
    )
    # Only rows at either end are kept, so no other rank has to be known.
    last = F.when(unrated > 0, rating.isNull()).otherwise(rating == F.col("_c.worst"))
    return at.where((rating == F.col("_c.best")) | last).select(
        "product_key", "product_name", "avg_rating",
        highest.cast("bigint").alias("highest_rating_rank"), lowest.cast("bigint").alias("lowest_rating_rank"),
    )


def rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: correlation of products' rounded rating with their units sold."""
    s = published_star(spark, source_dir)
    totals = marts.product_totals(s["fact"], s["product"])
    from starmart.operators.aggregates import pearson

    return totals.agg(pearson(F.col("avg_rating"), F.col("total_quantity")).alias("rating_sales_correlation"))


def most_reviewed(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most reviews."""
    s = published_star(spark, source_dir)
    totals = marts.product_totals(s["fact"], s["product"])
    top = top_ranked(totals, "reviews_count", "product_key", n, "reviews_rank")
    return _sorted_top(top, "reviews_rank", "product_key").select(
        "product_key", "product_name", "reviews_count", "reviews_rank"
    )


# -- customers --------------------------------------------------------------


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total purchases."""
    s = published_star(spark, source_dir)
    totals = marts.customer_totals(s["fact"], s["customer"])
    top = top_ranked(totals, "total_purchases", "customer_key", n, "customer_revenue_rank")
    return _sorted_top(top, "customer_revenue_rank", "customer_key").select(
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        "total_purchases",
        "customer_revenue_rank",
    )


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of customers with sales per country."""
    s = published_star(spark, source_dir)
    totals = marts.customer_totals(s["fact"], s["customer"])
    return totals.groupBy("customer_country").agg(F.count(F.lit(1)).cast("bigint").alias("customers_count"))


def customer_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and average check of every customer with sales."""
    s = published_star(spark, source_dir)
    return marts.customer_totals(s["fact"], s["customer"]).select("customer_key", "orders_count", "avg_check")


# -- months -----------------------------------------------------------------


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rows plus one row per year (month NULL): revenue and orders.

    Yearly revenue is rounded from the exact sum of the year's sales, not
    summed from rounded months. A month row needs a month: a dated sale
    whose date row lacks the month counts only in its year's row, which
    keeps (year, month) unique.
    """
    s = published_star(spark, source_dir)
    partials = marts.dated_partials(s["fact"], s["date"])
    rolled = (
        partials.rollup("year", "month")
        .agg(
            merged_total("_revenue").alias("_revenue"),
            F.sum("_rows").alias("_rows"),
            F.grouping_id().alias("_level"),
        )
        .where((F.col("_level") == 1) | ((F.col("_level") == 0) & F.col("month").isNotNull()))
    )
    return rolled.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        r2_total("_revenue").alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
    )


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue against the previous month with sales."""
    s = published_star(spark, source_dir)
    return marts.report_time_sales(s["fact"], s["date"]).select(
        "year", "month", "total_revenue", "previous_month_revenue", "revenue_delta"
    )


def monthly_avg_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and average order amount per month."""
    s = published_star(spark, source_dir)
    return marts.monthly_totals(s["fact"], s["date"]).select("year", "month", "orders_count", "avg_order_amount")


# -- stores -----------------------------------------------------------------


def top_stores(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` stores with the most revenue."""
    s = published_star(spark, source_dir)
    totals = marts.store_totals(s["fact"], s["store"])
    top = top_ranked(totals, "total_revenue", "store_key", n, "store_revenue_rank")
    return _sorted_top(top, "store_revenue_rank", "store_key").select(
        "store_key", "store_name", "store_city", "store_country", "total_revenue", "store_revenue_rank"
    )


def sales_by_city_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store revenue, stores and orders per city and country."""
    s = published_star(spark, source_dir)
    totals = marts.store_totals(s["fact"], s["store"])
    return totals.groupBy("store_city", "store_country").agg(
        r2_total(total("total_revenue")).alias("city_country_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("stores_count"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
    )


def store_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and average check of every store with sales."""
    s = published_star(spark, source_dir)
    return marts.store_totals(s["fact"], s["store"]).select("store_key", "store_name", "orders_count", "avg_check")


# -- suppliers --------------------------------------------------------------


def top_suppliers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` suppliers with the most revenue."""
    s = published_star(spark, source_dir)
    totals = marts.supplier_totals(s["fact"], s["supplier"], s["product"])
    top = top_ranked(totals, "total_revenue", "supplier_key", n, "supplier_revenue_rank")
    return _sorted_top(top, "supplier_revenue_rank", "supplier_key").select(
        "supplier_key", "supplier_name", "supplier_country", "total_revenue", "supplier_revenue_rank"
    )


def supplier_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products and row-weighted mean product price per supplier."""
    s = published_star(spark, source_dir)
    return marts.supplier_totals(s["fact"], s["supplier"], s["product"]).select(
        "supplier_key", "supplier_name", "products_count", "avg_product_price"
    )


def sales_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier revenue and suppliers per supplier country."""
    s = published_star(spark, source_dir)
    totals = marts.supplier_totals(s["fact"], s["supplier"], s["product"])
    return totals.groupBy("supplier_country").agg(
        r2_total(total("total_revenue")).alias("supplier_country_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("suppliers_count"),
    )
