"""Statistics of single sales per product category: quartiles of their totals, and how units respond to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import exact, r2
from starmart.operators.quantiles import exact_quantiles
from starmart.plans.marts import published_star

QUARTILES = {"lower_quartile": (1, 4), "median": (1, 2), "upper_quartile": (3, 4)}


def sale_quantiles(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Median and quartiles of the sale totals of each product category; sales without a total are left out."""
    totals = fact.where("sale_total_price is not null").groupBy("product_key", "sale_total_price").agg(F.count(F.lit(1)).alias("n"))
    totals = totals.join(product.select("product_key", "product_category"), "product_key")
    return exact_quantiles(totals, "product_category", "sale_total_price", QUARTILES, total="sales_count")


def price_response(fact: DataFrame, product: DataFrame) -> DataFrame:
    """By how many percent the units of a sale change when the same product costs one percent more.

    A least-squares line through the logarithms of unit price and units, each
    less its mean over the product, so dear and cheap products are not
    compared with one another. Returns ``sales_count``, ``products_count``,
    ``elasticity`` and ``standard_error`` per product category, NULL where no
    product was sold at two prices. Sales without units or at no price are left out.

    Squares and products of the deviations are summed per product while the
    sales are read, and added up per category.
    """
    units, amount = F.col("sale_quantity"), F.col("sale_total_price")
    price = F.coalesce(r2(F.try_divide(exact(amount), units.cast("decimal(20,0)"))), F.round(F.try_divide(amount, units), 2))
    sales = fact.where("sale_quantity > 0").withColumn("_price", price).where("_price > 0")
    sales = sales.select("product_key", "_price", F.ln("_price").alias("x"), F.ln(units).alias("y"))
    products = sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("_price") < F.max("_price")).alias("varied"),
        *(f.alias(name) for name, f in (("xx", F.var_pop("x")), ("xy", F.covar_pop("x", "y")), ("yy", F.var_pop("y")))),
    )
    products = products.withColumn("xx", F.when(F.col("varied"), F.col("xx")).otherwise(0.0))
    products = products.join(product.select("product_key", "product_category"), "product_key")
    sums = products.groupBy("product_category").agg(
        F.sum("n").alias("sales_count"), F.count(F.lit(1)).alias("products_count"), F.max("varied").alias("varied"),
        *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("xx", "xy", "yy")),
    )
    slope = F.when(F.col("varied"), F.col("xy") / F.when(F.col("varied"), F.col("xx")))
    free = F.col("sales_count") - F.col("products_count") - 1
    rest = F.greatest(F.col("yy") - F.col("elasticity") * F.col("xy"), F.lit(0.0))
    error = F.when(free > 0, F.sqrt(rest / F.when(free > 0, free) / F.when(F.col("varied"), F.col("xx"))))
    return sums.withColumn("elasticity", slope).select(
        "product_category", "sales_count", "products_count", "elasticity", error.alias("standard_error")
    )


def sale_quantiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of sale totals per category in the published star tables."""
    s = published_star(spark, source_dir)
    return sale_quantiles(s["fact"], s["product"])


def price_response_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Response of units to prices per category in the published star tables."""
    s = published_star(spark, source_dir)
    return price_response(s["fact"], s["product"])
