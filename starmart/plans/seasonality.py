"""Monthly revenue of product categories, split into trend, season and remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import merged_total, r2_total, total
from starmart.plans.marts import published_star
from starmart.session import materialize


def monthly_category_revenue(fact: DataFrame, date: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per product category and calendar month with dated sales.

    Sales are summed per product and day before they meet the two dimensions.
    """
    sales = fact.groupBy("product_key", "date_key").agg(total("sale_total_price").alias("_revenue"))
    days = date.where("full_date is not null").select(
        F.col("date_key").cast(fact.schema["date_key"].dataType).alias("date_key"),
        F.trunc("full_date", "month").alias("month"),
    )
    sales = sales.join(days, "date_key").groupBy("product_key", "month").agg(merged_total("_revenue").alias("_revenue"))
    sales = sales.join(product.select("product_key", "product_category"), "product_key")
    return sales.groupBy("product_category", "month").agg(r2_total(merged_total("_revenue")).alias("revenue"))


def sales_seasonality(fact: DataFrame, date: DataFrame, product: DataFrame) -> DataFrame:
    """Split each category's monthly revenue into trend, seasonal effect and remainder.

    Every category has a row for each month between the first and the last
    with sales of any category. The trend is a centred average over twelve
    months, and NULL within six months of either end. The seasonal effect of a
    calendar month is its average distance from the trend, moved so that the
    twelve effects add up to zero; it is NULL when less than two years are known.
    A window holds the months of one category.
    """
    sold = materialize(monthly_category_revenue(fact, date, product), "months")
    first, last = (sold.agg(f("month")).scalar() for f in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    every = sold.select("product_category").distinct().select("product_category", months)
    sold = sold.withColumnsRenamed({"product_category": "_category", "month": "_month"})
    found = F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month"))
    revenue = F.coalesce("revenue", F.lit(0.0))
    rows = every.join(sold, found, "left").select("product_category", "month", revenue.alias("revenue"))

    whole = Window.partitionBy("product_category")
    along = whole.orderBy("month")
    means = [F.avg("revenue").over(along.rowsBetween(*ends)) for ends in ((-6, 5), (-5, 6))]
    inside = F.count(F.lit(1)).over(along.rowsBetween(-6, 6)) == 13
    rows = rows.select(
        "*",
        F.when(inside, (means[0] + means[1]) / 2).alias("trend"),
        F.row_number().over(along).alias("_place"),
        F.count(F.lit(1)).over(whole).alias("_span"),
    )
    alike = Window.partitionBy("product_category", F.month("month"))
    rows = rows.withColumn("_effect", F.avg(F.col("revenue") - F.col("trend")).over(alike))
    # The first twelve months hold each calendar month once.
    centre = F.avg(F.when(F.col("_place") <= 12, F.col("_effect"))).over(whole)
    rows = rows.withColumn("seasonal", F.when(F.col("_span") >= 24, F.col("_effect") - centre))
    remainder = F.col("revenue") - F.col("trend") - F.col("seasonal")
    return rows.select("product_category", "month", "revenue", "trend", "seasonal", remainder.alias("remainder"))


def sales_seasonality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend, season and remainder of category revenue in the published star tables."""
    s = published_star(spark, source_dir)
    return sales_seasonality(s["fact"], s["date"], s["product"])
