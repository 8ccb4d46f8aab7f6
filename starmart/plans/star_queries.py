"""Everyday queries over the published star tables, one per generic operator:
joins, grouped aggregates, whole-table statistics, ranks, group totals,
day-over-day change and top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import mean_value, null_default, r2_difference, r2_total, total
from starmart.operators.aggregates import (
    agg_avg_money,
    agg_count,
    agg_count_distinct,
    agg_max,
    agg_sum,
    pearson,
)
from starmart.operators.joins import attach_scalar, join_fact_dim, join_star
from starmart.operators.windows import lag_by, partition_count, partition_total, rank_by
from starmart.plans.questions import top_ranked
from starmart.sources.tables import read_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# -- joins ------------------------------------------------------------------


def join_fact_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its product's name, category, price and rating."""
    fact = _t(spark, source_dir, "star_fact").select(
        "source_sale_id", "product_key", "sale_quantity", "sale_total_price"
    )
    product = _t(spark, source_dir, "star_product").select(
        "product_key", "product_name", "product_category", "product_price", "product_rating"
    )
    return join_fact_dim(fact, product, "product_key").select(
        "source_sale_id",
        "product_key",
        "sale_quantity",
        "sale_total_price",
        "product_name",
        "product_category",
        "product_price",
        "product_rating",
    )


def join_sale_supplier_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its own supplier's name and country and its product's price."""
    fact = _t(spark, source_dir, "star_fact").select(
        "source_sale_id", "supplier_key", "product_key", "sale_total_price"
    )
    joined = join_star(
        fact,
        [
            (_t(spark, source_dir, "star_supplier"), "supplier_key", ["supplier_name", "supplier_country"]),
            (_t(spark, source_dir, "star_product"), "product_key", ["product_price"]),
        ],
    )
    return joined.select(
        "source_sale_id",
        "supplier_key",
        "product_key",
        "sale_total_price",
        "supplier_name",
        "supplier_country",
        "product_price",
    )


def mean_sale_total_on_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the table-wide mean sale total (0.0 when undefined)."""
    fact = _t(spark, source_dir, "star_fact")
    mean = fact.agg(
        mean_value(total("sale_total_price"), F.count("sale_total_price"))
    ).scalar()
    return attach_scalar(
        fact.select("source_sale_id", "customer_key", "sale_total_price"), mean, "mean_sale_total", default=0.0
    )


# -- aggregates -------------------------------------------------------------


def units_by_store_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per (store, supplier) pair of the fact."""
    fact = _t(spark, source_dir, "star_fact")
    return agg_sum(fact, ["store_key", "supplier_key"], "sale_quantity", "total_quantity").select(
        "store_key", "supplier_key", F.col("total_quantity").cast("bigint").alias("total_quantity")
    )


def sales_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows per customer key of the fact."""
    fact = _t(spark, source_dir, "star_fact")
    return agg_count(fact, ["customer_key"], "orders_count")


def average_check_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean sale total per store, rounded to cents."""
    fact = _t(spark, source_dir, "star_fact")
    return agg_avg_money(fact, ["store_key"], "sale_total_price", "avg_check")


def largest_sale_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest single sale total per customer key."""
    fact = _t(spark, source_dir, "star_fact")
    return agg_max(fact, ["customer_key"], "sale_total_price", "max_sale_total")


def products_per_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products and sale rows per supplier key of the fact."""
    fact = _t(spark, source_dir, "star_fact")
    return agg_count_distinct(fact, ["supplier_key"], "product_key", "products_count", "sales_count")


def quantity_total_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: correlation of units and sale total over all sale rows."""
    fact = _t(spark, source_dir, "star_fact")
    return fact.agg(
        pearson(F.col("sale_quantity"), F.col("sale_total_price")).alias("quantity_total_correlation")
    )


def average_price_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean list price per product category, rounded to cents."""
    product = _t(spark, source_dir, "star_product")
    return agg_avg_money(product, ["product_category"], "product_price", "avg_price")


def rating_or_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its rating and the rating with 0.0 for missing."""
    product = _t(spark, source_dir, "star_product")
    return product.select(
        "product_key", "product_rating", null_default(F.col("product_rating"), 0.0).alias("rating_or_zero")
    )


# -- ranks and group totals -------------------------------------------------


def rank_products_by_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product ranked by review count, most first, missing last."""
    product = _t(spark, source_dir, "star_product").select("product_key", "product_reviews")
    return rank_by(product, "product_reviews", "reviews_rank", descending=True)


def rank_products_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product ranked by rating, lowest first, unrated first."""
    product = _t(spark, source_dir, "star_product").select("product_key", "product_rating")
    return rank_by(product, "product_rating", "rating_rank", descending=False, nulls_first=True)


def category_price_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its category's total list price."""
    product = _t(spark, source_dir, "star_product").select("product_key", "product_category", "product_price")
    return partition_total(product, ["product_category"], "product_price", "category_price_total").select(
        "product_key", "product_category", "category_price_total"
    )


def customers_per_country_on_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with the number of customers of its country."""
    customer = _t(spark, source_dir, "star_customer").select("customer_key", "customer_country")
    return partition_count(customer, ["customer_country"], "customers_in_country")


def most_expensive_products(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most expensive products with their price rank."""
    product = _t(spark, source_dir, "star_product").select("product_key", "product_name", "product_price")
    top = top_ranked(product, "product_price", "product_key", n, "price_rank")
    return top.orderBy("price_rank", "product_key").select("product_key", "product_name", "product_price", "price_rank")


# -- day over day -----------------------------------------------------------


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue per sale date that has sale rows, rounded to cents."""
    return (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(r2_total(total("sale_total_price")).alias("daily_revenue"))
    )


def previous_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales day's revenue beside the previous sales day's."""
    days = daily_revenue(_t(spark, source_dir, "star_fact"))
    # One row per calendar day with sales: a short, bounded series.
    return lag_by(days, ["date_key"], "daily_revenue", "previous_revenue")


def day_over_day_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales day's revenue, the previous sales day's (0.0 if none) and the change."""
    days = previous_day_revenue(spark, source_dir)
    previous = null_default(F.col("previous_revenue"), 0.0)
    return days.select(
        "date_key",
        "daily_revenue",
        previous.alias("previous_revenue"),
        r2_difference("daily_revenue", previous).alias("revenue_delta"),
    )
