"""What is known about customers: their segments, duplicate records and next products."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import merged_total, r2_total, total
from starmart.functions.numbers import WHITE_SPACE
from starmart.operators.joins import join_per_key
from starmart.operators.windows import rank_many, value_ranks
from starmart.plans.staging import STAGING_TABLE, load_sales_extract_job, read_extract
from starmart.plans.star import assign_keys, dim_customer, fact_sales
from starmart.session import materialize, new_run_dir
from starmart.sources.store import FolderStore
from starmart.sources.tables import read_table

log = logging.getLogger(__name__)


def customer_segments(fact: DataFrame) -> DataFrame:
    """Grade each customer from 1 to 5 by latest sale, number of sales and amount spent.

    A grade tells in which fifth of all customers the value lies, counted by
    the customers with a smaller one; equal values get equal grades, and a
    missing value is the smallest. ``segment`` joins the three grades.
    """
    customers = materialize(
        fact.groupBy("customer_key").agg(
            F.max("date_key").cast("bigint").alias("last_date_key"),
            F.count(F.lit(1)).alias("orders_count"),
            r2_total(total("sale_total_price")).alias("total_purchases"),
        ),
        "customers",
    )
    measures = {"recency": "last_date_key", "frequency": "orders_count", "monetary": "total_purchases"}
    ranked = rank_many(customers, [(m, f"_{name}", False, True) for name, m in measures.items()])
    ranked = ranked.withColumn("_customers", customers.agg(F.count(F.lit(1))).scalar())
    scores = [F.expr(f"cast(1 + 5 * (_{name} - 1) div _customers as int)").alias(f"{name}_score") for name in measures]
    return ranked.select(*customers.columns, *scores).withColumn("segment", F.concat(*[f"{n}_score" for n in measures]))


def customer_persons(keyed: DataFrame) -> DataFrame:
    """Each customer record with the person it belongs to and that person's sales.

    Records whose e-mails agree, but for case and surrounding white space, are
    one person, known by the smallest of their keys. A record without e-mail
    is a person alone. ``customer_orders`` counts the record's own sales.
    """
    sales = fact_sales(keyed).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("customer_orders"), total("sale_total_price").alias("_spent")
    )
    email = F.lower(F.trim("customer_email", F.lit(WHITE_SPACE)))
    records = dim_customer(keyed).select("customer_key", F.nullif(email, F.lit("")).alias("person_email"))
    alone = F.when(F.col("person_email").isNull(), F.col("customer_key"))
    records = materialize(records.join(sales, "customer_key").withColumn("_alone", alone), "persons")
    persons = records.groupBy("person_email", "_alone").agg(
        F.min("customer_key").alias("person_key"),
        F.count(F.lit(1)).alias("person_records"),
        F.sum("customer_orders").alias("person_orders"),
        r2_total(merged_total("_spent")).alias("person_purchases"),
    )
    persons = persons.withColumn("_n", F.col("person_records"))
    same = ["person_email", "_alone"]
    return join_per_key(records.drop("_spent"), persons, same, same, "_n").drop("_alone")


def unify_customers_job(store) -> DataFrame:
    """Find the persons behind the staged customers and write the sales fact by person.

    Writes ``customer_person`` and ``fact_sales_by_person``, the fact with
    ``person_key`` in place of ``customer_key``, and returns the former.
    """
    keyed = assign_keys(store.read(STAGING_TABLE))
    store.write("customer_person", customer_persons(keyed))
    persons = store.read("customer_person")
    fact = fact_sales(keyed)
    owners = persons.select("customer_key", "person_key", "customer_orders")
    by_person = join_per_key(fact, owners, ["customer_key"], ["customer_key"], "customer_orders")
    columns = ["person_key" if c == "customer_key" else c for c in fact.columns]
    store.write("fact_sales_by_person", by_person.select(columns))
    return persons.select(
        "customer_key", "person_key", "person_email", "person_records", "person_orders", "person_purchases"
    )


def recommend_products(training: DataFrame, *, count: int = 10) -> DataFrame:
    """Recommend to every customer the ``count`` products not bought yet that most customers bought.

    Products are put in order of their number of customers. Between two
    neighbouring products of a customer in that order lie products that they
    have not bought; the first ``count`` of these are read off the gaps, so no
    customer is ever compared with all products. ``score`` is the number of
    customers of the product.
    """
    bought = materialize(training.select("customer_key", "product_key").distinct(), "bought")
    products = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("customers"))
    order = F.struct((-F.col("customers")).alias("fewer"), "product_key")
    places = value_ranks(products.select(order.alias("_order")), "_order", "place", descending=False)
    places = materialize(places.select("_v.product_key", "place", (-F.col("_v.fewer")).alias("customers")), "places")

    own = join_per_key(bought, places, ["product_key"], ["product_key"], "customers").select("customer_key", "place")
    start = bought.select("customer_key", F.lit(0).cast("bigint").alias("place")).distinct()
    along = Window.partitionBy("customer_key").orderBy("place")
    last = places.agg(F.max("place")).scalar()
    gaps = own.union(start).select(
        "customer_key",
        F.col("place").alias("after"),
        (F.row_number().over(along) - 1).cast("bigint").alias("passed"),
        F.lead("place").over(along).alias("until"),
    )
    end = F.least(F.coalesce(F.col("until") - 1, last), F.col("passed") + count)
    free = gaps.withColumn("end", end).where("end > after")
    free = free.select("customer_key", "passed", F.explode(F.sequence(F.col("after") + 1, "end")).alias("place"))
    free = materialize(
        free.select("customer_key", (F.col("place") - F.col("passed")).cast("int").alias("rank"), "place"), "free"
    )
    named = free.groupBy("place").agg(F.count(F.lit(1)).alias("_n")).join(places, "place")
    named = named.select("place", "product_key", F.col("customers").cast("double").alias("score"), "_n")
    return join_per_key(free, named, ["place"], ["place"], "_n").select("customer_key", "rank", "product_key", "score")


def held_out_share(recommended: DataFrame, training: DataFrame, later: DataFrame) -> float | None:
    """The share of later first purchases, by customers known from training, that were recommended."""
    pair = ["customer_key", "product_key"]
    new = later.select(pair).distinct().join(training.select(pair).distinct(), pair, "left_anti")
    new = new.join(training.select("customer_key").distinct(), "customer_key", "left_semi")
    hits = new.join(recommended.select(*pair, F.lit(1).alias("hit")), pair, "left")
    return hits.agg(F.try_divide(F.count("hit"), F.count(F.lit(1)))).first()[0]


# ---------------------------------------------------------------------------
# Queries over a folder of Parquet tables.


def customer_segments_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments of the customers of the published sales fact."""
    return customer_segments(read_table(spark, source_dir, "star_fact"))


def unify_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer record of the extract."""
    store = FolderStore(spark, new_run_dir(spark, "persons"))
    load_sales_extract_job(read_extract(spark, source_dir), store)
    return unify_customers_job(store)


def recommend_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer, learned without the latest month, which then tests them."""
    fact = read_table(spark, source_dir, "star_fact").select("customer_key", "product_key", "date_key")
    latest = fact.agg(F.expr("max(date_key div 100)")).scalar()
    held_out = F.coalesce(F.expr("date_key div 100") == latest, F.lit(False))
    training = fact.where(~held_out)
    recommended = materialize(recommend_products(training), "recommended")
    log.info("recommended share of the latest month's first purchases: %s", held_out_share(recommended, training, fact.where(held_out)))
    return recommended
