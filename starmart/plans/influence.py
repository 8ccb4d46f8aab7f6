"""Products that lead customers to further purchases, by a random walk back through purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize
from starmart.sources.tables import read_table

#: Probability of a jump to any product in each step.
JUMP = 0.15
#: The walk has settled when no product's share moved by more than this part of itself.
SETTLED = 1e-5


def product_influence(fact: DataFrame, jump: float = JUMP, settled: float = SETTLED) -> DataFrame:
    """The share of time an endless walk back through purchases spends on each product.

    From a product the walk picks one of its sales, then one earlier sale of
    the same customer, and goes to that sale's product. With probability
    ``jump``, or without an earlier sale, it goes to any product. Returns
    ``product_key``, ``influence`` and ``lift``, the influence divided by the
    product's share of all sales. Only sales with a ``date_key`` count.

    No pairs of sales or products are formed. Every sale hands its product's
    share to the customer's day, each day divides it by the number of earlier
    sales, and what a sale receives is the sum over all later days. So a
    customer is put in order by days, however many sales they have. Each round
    is written to the shared folder. All sales are shuffled in each round, so
    numbers stand in for the long keys of customers and products.
    """
    sales = fact.where("date_key is not null").groupBy("customer_key", "date_key", "product_key").agg(F.count(F.lit(1)).alias("n"))
    sales = materialize(sales, "influence-sales")
    products = _numbered(sales.groupBy("product_key").agg(F.sum("n").alias("sold")), "product")
    customers = _numbered(sales.select("customer_key").distinct(), "customer")
    totals = products.agg(F.count(F.lit(1)).alias("products"), F.sum("sold").alias("sales")).first()
    if not totals["products"]:
        return products.select("product_key", F.lit(0.0).alias("influence"), F.lit(0.0).alias("lift"))
    sales = sales.join(products.select("product_key", "product"), "product_key", "left").join(customers, "customer_key", "left")
    sales = materialize(sales.select("customer", "date_key", "product", "n"), "influence-sales")
    days = sales.groupBy("customer", "date_key").agg(F.sum("n").alias("sold"))
    by_day = Window.partitionBy("customer").orderBy("date_key")
    earlier = F.coalesce(F.sum("sold").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = materialize(days.select("customer", "date_key", earlier.alias("earlier")), "influence-days")
    anywhere = 1 / totals["products"]
    state = materialize(products.select("product", "sold", F.lit(anywhere).alias("share")), "influence")
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    while True:
        handed = sales.join(state.select("product", (F.col("share") / F.col("sold")).alias("each")), "product")
        handed = handed.groupBy("customer", "date_key").agg(F.sum(F.col("n") * F.col("each")).alias("handed"))
        handed = days.join(handed, ["customer", "date_key"])
        spread = F.when(F.col("earlier") > 0, F.col("handed") / F.col("earlier"))
        received = handed.select("customer", "date_key", F.sum(spread).over(later).alias("received"))
        followed = sales.join(received.where("received is not null"), ["customer", "date_key"])
        followed = followed.groupBy("product").agg(F.sum(F.col("n") * F.col("received")).alias("followed"))
        moved = state.join(followed, "product", "left").withColumn("followed", F.coalesce("followed", F.lit(0.0)))
        # Whatever is not followed to an earlier sale goes to any product.
        rest = 1 - (1 - jump) * followed.agg(F.coalesce(F.sum("followed"), F.lit(0.0))).scalar()
        share = (1 - jump) * F.col("followed") + rest * anywhere
        state = materialize(moved.select("product", "sold", share.alias("share"), F.abs(share / F.col("share") - 1).alias("change")), "influence")
        if state.agg(F.max("change")).first()[0] <= settled:
            break
    lift = F.col("share") * totals["sales"] / F.col("sold")
    named = state.join(products.select("product_key", "product"), "product")
    return named.select("product_key", F.col("share").alias("influence"), lift.alias("lift"))


def _numbered(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` with a number for each row in column ``name``, written so that it stays the same."""
    return materialize(keys.withColumn(name, F.monotonically_increasing_id()), f"influence-{name}s")


def product_influence_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Influence of every product with dated sales in the published fact."""
    return product_influence(read_table(spark, source_dir, "star_fact"))
