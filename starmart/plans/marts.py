"""Reporting: the six sales marts over a star schema, and per-seller,
per-pet-category and per-store monthly views of the same fact.

Each mart first aggregates the fact by its dimension key (partial
aggregation combines a hot key inside each task), then joins the much
smaller aggregate to the dimension. That is the same as joining first,
because dimension keys are unique. Ranks and group totals are added with
the distributed operators of :mod:`starmart.operators.windows`.

Money follows one rule throughout: amounts are summed exactly as decimals
of their shortest decimal form, and each published figure is rounded once,
half away from zero, to cents. Ranks, group totals and deltas use the
rounded figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import merged_total, r2_amount, r2_difference, r2_mean, r2_total, total, weighted_total
from starmart.operators.aggregates import pearson
from starmart.operators.windows import lag_by, partition_count, partition_total, rank_by, rank_many
from starmart.session import materialize
from starmart.sources.tables import TableSet


def _money_partials(amount: str = "sale_total_price") -> list[F.Column]:
    return [
        total(amount).alias("_revenue"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(amount).alias("_priced"),
    ]


# ---------------------------------------------------------------------------
# Products


def product_totals(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per product with sales: units, revenue, sale count, rating and reviews."""
    per_key = fact.groupBy("product_key").agg(
        F.sum("sale_quantity").cast("bigint").alias("total_quantity"), *_money_partials()
    )
    dims = product.select(
        "product_key", "product_name", "product_category", "product_rating", "product_reviews"
    )
    joined = per_key.join(dims, "product_key", "inner")
    return joined.select(
        "product_key",
        "product_name",
        "product_category",
        "total_quantity",
        r2_total("_revenue").alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("sales_count"),
        # Every joined row of a product carries the dimension's one rating,
        # so their mean is that rating.
        r2_amount("product_rating").alias("avg_rating"),
        F.col("product_reviews").cast("int").alias("reviews_count"),
    )


def report_product_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Units, revenue, sales, rating and reviews per product, with a units rank
    and the product category's revenue."""
    return product_sales_from_totals(materialize(product_totals(fact, product)))


def product_sales_from_totals(totals: DataFrame) -> DataFrame:
    """The product sales mart from (materialized) per-product totals."""
    ranked = rank_by(totals, "total_quantity", "product_sales_rank", descending=True)
    with_category = partition_total(
        ranked, ["product_category"], "total_revenue", "category_revenue", source=totals
    )
    return with_category.select(
        "product_key",
        "product_name",
        "product_category",
        "total_quantity",
        "total_revenue",
        "sales_count",
        "avg_rating",
        "reviews_count",
        "product_sales_rank",
        "category_revenue",
    )


def rating_sales_correlation(totals: DataFrame) -> F.Column:
    """Scalar subquery: Pearson correlation of rounded rating and units over products."""
    return totals.agg(pearson(F.col("avg_rating"), F.col("total_quantity"))).scalar()


def report_product_quality(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Rating and review ranks per product, with the rating-to-units correlation
    on every row."""
    return product_quality_from_totals(materialize(product_totals(fact, product)))


def product_quality_from_totals(product_totals_df: DataFrame) -> DataFrame:
    """The product quality mart from (materialized) per-product totals."""
    totals = product_totals_df.select(
        "product_key",
        "product_name",
        "product_category",
        "avg_rating",
        "reviews_count",
        "total_quantity",
        "total_revenue",
    )
    ranked = rank_many(
        totals,
        [
            ("avg_rating", "highest_rating_rank", True, False),
            ("avg_rating", "lowest_rating_rank", False, True),
            ("reviews_count", "reviews_rank", True, False),
        ],
    )
    return ranked.select(
        "product_key",
        "product_name",
        "product_category",
        "avg_rating",
        "reviews_count",
        "total_quantity",
        "total_revenue",
        "highest_rating_rank",
        "lowest_rating_rank",
        "reviews_rank",
        rating_sales_correlation(totals).alias("rating_sales_correlation"),
    )


# ---------------------------------------------------------------------------
# Customers


def customer_totals(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per customer with sales: spend, order count and average check."""
    per_key = fact.groupBy("customer_key").agg(*_money_partials())
    dims = customer.select(
        "customer_key", "customer_first_name", "customer_last_name", "customer_email", "customer_country"
    )
    return per_key.join(dims, "customer_key", "inner").select(
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        r2_total("_revenue").alias("total_purchases"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        r2_mean(F.col("_revenue"), F.col("_priced")).alias("avg_check"),
    )


def report_customer_sales(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Customer totals with a spend rank and the number of customers per country."""
    totals = materialize(customer_totals(fact, customer))
    ranked = rank_by(totals, "total_purchases", "customer_revenue_rank", descending=True)
    counted = partition_count(ranked, ["customer_country"], "customers_in_country", source=totals)
    return counted.select(
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        "total_purchases",
        "orders_count",
        "avg_check",
        "customer_revenue_rank",
        "customers_in_country",
    )


# ---------------------------------------------------------------------------
# Months


def dated_partials(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Exact money partials per sale date, joined to the date's year and month.

    Undated sales (NULL date key) never match and drop out.
    """
    per_day = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(*_money_partials())
    )
    days = date.where(F.col("date_key").isNotNull()).select(
        F.col("date_key").cast(fact.schema["date_key"].dataType).alias("date_key"), "year", "month"
    )
    return per_day.join(days, "date_key", "inner")


def monthly_totals(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Per (year, month) with dated sales: revenue, orders and average order."""
    per_month = (
        dated_partials(fact, date)
        .groupBy("year", "month")
        .agg(
            merged_total("_revenue").alias("_revenue"),
            F.sum("_rows").alias("_rows"),
            F.sum("_priced").alias("_priced"),
        )
    )
    return per_month.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        r2_total("_revenue").alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        r2_mean(F.col("_revenue"), F.col("_priced")).alias("avg_order_amount"),
    )


def report_time_sales(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Monthly revenue with the previous sales month's revenue and the change.

    The previous month is the nearest earlier month with sales, across
    years; calendar gaps are not filled. The series has one row per month
    with sales, so the ordered window over it is small and bounded.
    """
    months = monthly_totals(fact, date)
    with_previous = lag_by(months, ["year", "month"], "total_revenue", "_previous")
    previous = F.coalesce(F.col("_previous"), F.lit(0.0))
    return with_previous.select(
        "year",
        "month",
        "total_revenue",
        "orders_count",
        "avg_order_amount",
        previous.alias("previous_month_revenue"),
        r2_difference("total_revenue", previous).alias("revenue_delta"),
    )


# ---------------------------------------------------------------------------
# Stores


def store_totals(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Per store with sales: revenue, order count and average check."""
    per_key = fact.groupBy("store_key").agg(*_money_partials())
    dims = store.select("store_key", "store_name", "store_city", "store_country")
    return per_key.join(dims, "store_key", "inner").select(
        "store_key",
        "store_name",
        "store_city",
        "store_country",
        r2_total("_revenue").alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        r2_mean(F.col("_revenue"), F.col("_priced")).alias("avg_check"),
    )


def report_store_sales(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Store totals with a revenue rank and revenue per city and country."""
    totals = materialize(store_totals(fact, store))
    ranked = rank_by(totals, "total_revenue", "store_revenue_rank", descending=True)
    with_city = partition_total(
        ranked, ["store_city", "store_country"], "total_revenue", "city_country_revenue", source=totals
    )
    return with_city.select(
        "store_key",
        "store_name",
        "store_city",
        "store_country",
        "total_revenue",
        "orders_count",
        "avg_check",
        "store_revenue_rank",
        "city_country_revenue",
    )


# ---------------------------------------------------------------------------
# Suppliers


def supplier_totals(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Per supplier of the sale lines: revenue, distinct products, mean price.

    The supplier is the fact's own supplier key, never the product's. The
    mean price is over joined sale rows (weighted by rows) using the
    product dimension's price. The fact is first reduced to one row per
    (supplier, product) pair, so the joins see pairs, not sale lines.
    """
    pairs = fact.groupBy("supplier_key", "product_key").agg(
        total("sale_total_price").alias("_revenue"), F.count(F.lit(1)).alias("_rows")
    )
    priced = pairs.join(product.select("product_key", "product_price"), "product_key", "inner")
    named = priced.join(
        supplier.select("supplier_key", "supplier_name", "supplier_city", "supplier_country"),
        "supplier_key",
        "inner",
    )
    per_supplier = named.groupBy("supplier_key", "supplier_name", "supplier_city", "supplier_country").agg(
        merged_total("_revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("products_count"),
        weighted_total("product_price", "_rows").alias("_price_total"),
        F.sum(F.when(F.col("product_price").isNotNull(), F.col("_rows"))).alias("_priced_rows"),
    )
    return per_supplier.select(
        "supplier_key",
        "supplier_name",
        "supplier_city",
        "supplier_country",
        r2_total("_revenue").alias("total_revenue"),
        F.col("products_count").cast("bigint").alias("products_count"),
        r2_mean(F.col("_price_total"), F.col("_priced_rows")).alias("avg_product_price"),
    )


def report_supplier_sales(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Supplier totals with a revenue rank and revenue per supplier country."""
    totals = materialize(supplier_totals(fact, supplier, product))
    ranked = rank_by(totals, "total_revenue", "supplier_revenue_rank", descending=True)
    with_country = partition_total(
        ranked, ["supplier_country"], "total_revenue", "supplier_country_revenue", source=totals
    )
    return with_country.select(
        "supplier_key",
        "supplier_name",
        "supplier_city",
        "supplier_country",
        "total_revenue",
        "products_count",
        "avg_product_price",
        "supplier_revenue_rank",
        "supplier_country_revenue",
    )


# ---------------------------------------------------------------------------
# All six, from a set of star tables


def sales_mart_builders(star) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six marts from star tables named ``fact``, ``product``,
    ``customer``, ``date``, ``store`` and ``supplier``, in publishing order.

    Building a mart writes its per-entity totals, so builders can run in
    parallel threads. One pass over the fact per product feeds both product
    marts.
    """
    fact = star["fact"]
    per_product = materialize(product_totals(fact, star["product"]))
    return {
        "report_product_sales": lambda: product_sales_from_totals(per_product),
        "report_customer_sales": lambda: report_customer_sales(fact, star["customer"]),
        "report_time_sales": lambda: report_time_sales(fact, star["date"]),
        "report_store_sales": lambda: report_store_sales(fact, star["store"]),
        "report_supplier_sales": lambda: report_supplier_sales(fact, star["supplier"], star["product"]),
        "report_product_quality": lambda: product_quality_from_totals(per_product),
    }


def sales_marts(star) -> dict[str, DataFrame]:
    """The six marts, built one after another, in publishing order."""
    return {name: build() for name, build in sales_mart_builders(star).items()}


# ---------------------------------------------------------------------------
# Queries over a folder of published star tables (star_fact, star_product, ...).


def published_star(spark: SparkSession, source_dir: str) -> TableSet:
    """The published star tables (``star_fact``, ``star_product``, ...) by role."""
    names = ("fact", "product", "customer", "date", "store", "supplier", "seller")
    return TableSet(spark, source_dir, {n: f"star_{n}" for n in names})


def report_product_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product sales mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_product_sales(s["fact"], s["product"])


def report_customer_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer sales mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_customer_sales(s["fact"], s["customer"])


def report_time_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sales mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_time_sales(s["fact"], s["date"])


def report_store_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store sales mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_store_sales(s["fact"], s["store"])


def report_supplier_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier sales mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_supplier_sales(s["fact"], s["supplier"], s["product"])


def report_product_quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product quality mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_product_quality(s["fact"], s["product"])


# ---------------------------------------------------------------------------
# Sellers and pet categories.


def seller_totals(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Per seller with sales: revenue, order count and average check."""
    per_key = fact.groupBy("seller_key").agg(*_money_partials())
    dims = seller.select("seller_key", "seller_first_name", "seller_last_name", "seller_country")
    return per_key.join(dims, "seller_key", "inner").select(
        "seller_key",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
        r2_total("_revenue").alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        r2_mean(F.col("_revenue"), F.col("_priced")).alias("avg_check"),
    )


def report_seller_sales(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Revenue, orders and average check per seller, with a revenue rank."""
    totals = materialize(seller_totals(fact, seller))
    ranked = rank_by(totals, "total_revenue", "seller_revenue_rank", descending=True)
    return ranked.select(
        "seller_key",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
        "total_revenue",
        "orders_count",
        "avg_check",
        "seller_revenue_rank",
    )


def pet_category_sales(fact: DataFrame, product: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue, units and sale lines per pet category and sale year.

    The fact is reduced to (product, date) partials before it meets the
    two dimensions; undated sales and sales of unknown products drop out.
    """
    partials = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("product_key", "date_key")
        .agg(
            total("sale_total_price").alias("_revenue"),
            F.sum("sale_quantity").alias("_units"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    days = date.where(F.col("date_key").isNotNull()).select(
        F.col("date_key").cast(fact.schema["date_key"].dataType).alias("date_key"), "year"
    )
    joined = partials.join(product.select("product_key", "pet_category"), "product_key", "inner").join(
        days, "date_key", "inner"
    )
    return joined.groupBy("pet_category", "year").agg(
        r2_total(merged_total("_revenue")).alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_quantity"),
        F.sum("_rows").cast("bigint").alias("sales_count"),
    ).select(
        "pet_category",
        F.col("year").cast("int").alias("year"),
        "total_revenue",
        "total_quantity",
        "sales_count",
    )


def report_seller_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller sales mart of the published star tables in ``source_dir``."""
    s = published_star(spark, source_dir)
    return report_seller_sales(s["fact"], s["seller"])


def pet_category_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and sale lines per pet category and year of the published star."""
    s = published_star(spark, source_dir)
    return pet_category_sales(s["fact"], s["product"], s["date"])


def store_monthly_sales(fact: DataFrame, store: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue and orders per store and month, with the store's previous
    sales month's revenue (0.0 when none) and the change.

    The fact is reduced to (store, day) partials before meeting the date
    and store dimensions. The lag runs in windows partitioned by store, each
    holding at most one row per calendar month of sales.
    """
    per_day = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("store_key", "date_key")
        .agg(total("sale_total_price").alias("_revenue"), F.count(F.lit(1)).alias("_rows"))
    )
    days = date.where(F.col("date_key").isNotNull()).select(
        F.col("date_key").cast(fact.schema["date_key"].dataType).alias("date_key"), "year", "month"
    )
    monthly = (
        per_day.join(days, "date_key", "inner")
        .groupBy("store_key", "year", "month")
        .agg(merged_total("_revenue").alias("_revenue"), F.sum("_rows").alias("_rows"))
        .join(store.select("store_key", "store_name"), "store_key", "inner")
    )
    revenue = r2_total("_revenue")
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    previous = F.coalesce(F.lag(revenue).over(Window.partitionBy("store_key").orderBy(*order)), F.lit(0.0))
    return monthly.select(
        "store_key",
        "store_name",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        revenue.alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        previous.alias("previous_month_revenue"),
    ).withColumn("revenue_delta", r2_difference("total_revenue", "previous_month_revenue"))


def store_monthly_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per store with the change against its previous sales month."""
    s = published_star(spark, source_dir)
    return store_monthly_sales(s["fact"], s["store"], s["date"])
