"""Modelling: split staged sale lines into six dimensions and one fact.

Dimension rows are keyed by SHA-256 hashes of their natural keys. When
several lines share a key but differ in other attributes, the kept row is
fixed by a rule instead of chance: the smallest sale id (read as a bigint,
NULL first), then the smallest output columns in order, NULLs first and
text by code point. The fact keeps every line, with no lookups.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_parts
from starmart.functions.keys import surrogate_key, unambiguous_key
from starmart.operators.aggregates import dedup_by_key
from starmart.plans.staging import STAGING_TABLE, read_extract, sale_id, staged_extract
from starmart.schema import CUSTOMER_NATURAL_KEY, NATURAL_KEYS
from starmart.session import new_run_dir
from starmart.sources.store import FolderStore, publish

log = logging.getLogger(__name__)

# Output columns of each dimension, after its key.
DIM_CUSTOMER_COLUMNS = {
    "source_customer_id": "sale_customer_id",
    "customer_first_name": "customer_first_name",
    "customer_last_name": "customer_last_name",
    "customer_age": "customer_age",
    "customer_email": "customer_email",
    "customer_country": "customer_country",
    "customer_postal_code": "customer_postal_code",
    "customer_pet_type": "customer_pet_type",
    "customer_pet_name": "customer_pet_name",
    "customer_pet_breed": "customer_pet_breed",
}
DIM_SELLER_COLUMNS = {
    "source_seller_id": "sale_seller_id",
    "seller_first_name": "seller_first_name",
    "seller_last_name": "seller_last_name",
    "seller_email": "seller_email",
    "seller_country": "seller_country",
    "seller_postal_code": "seller_postal_code",
}
DIM_SUPPLIER_COLUMNS = {
    c: c
    for c in (
        "supplier_name",
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    )
}
DIM_PRODUCT_COLUMNS = {
    "supplier_key": "supplier_key",
    "source_product_id": "sale_product_id",
    **{
        c: c
        for c in (
            "product_name",
            "product_category",
            "pet_category",
            "product_price",
            "product_quantity",
            "product_weight",
            "product_color",
            "product_size",
            "product_brand",
            "product_material",
            "product_description",
            "product_rating",
            "product_reviews",
            "product_release_date",
            "product_expiry_date",
        )
    },
}
DIM_STORE_COLUMNS = {
    c: c
    for c in (
        "store_name",
        "store_location",
        "store_city",
        "store_state",
        "store_country",
        "store_phone",
        "store_email",
    )
}


def key_columns(staged: DataFrame) -> dict[str, F.Column]:
    """The five dimension hash keys and the integer date key, as column expressions."""
    keys = {name: surrogate_key(*parts) for name, parts in NATURAL_KEYS.items()}
    keys["date_key"] = date_key(F.col("sale_date"))
    return keys


def assign_keys(staged: DataFrame) -> DataFrame:
    """Staged lines with the five dimension hash keys and the integer date key.

    Catalyst prunes the keys a later projection does not use, so each
    dimension hashes only its own natural key.
    """
    return staged.withColumns(key_columns(staged))


# Key and other columns of the dimensions with a hash key.
HASHED_DIMENSIONS = {
    "dim_customer": ("customer_key", DIM_CUSTOMER_COLUMNS),
    "dim_seller": ("seller_key", DIM_SELLER_COLUMNS),
    "dim_supplier": ("supplier_key", DIM_SUPPLIER_COLUMNS),
    "dim_product": ("product_key", DIM_PRODUCT_COLUMNS),
    "dim_store": ("store_key", DIM_STORE_COLUMNS),
}


def dimension_lines(keyed: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The columns of a dimension on every sale line, with the sale id that decides which line is kept."""
    return keyed.select(
        F.col(key),
        sale_id(F.col("id")).alias("_sale_id"),
        *[F.col(src).alias(out) for out, src in columns.items()],
    )


def _dimension(keyed: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    return dedup_by_key(dimension_lines(keyed, key, columns), key, order=[F.col("_sale_id")], columns=list(columns))


def dim_customer(keyed: DataFrame) -> DataFrame:
    """One row per customer key, with pet attributes."""
    return _dimension(keyed, "customer_key", DIM_CUSTOMER_COLUMNS)


def dim_seller(keyed: DataFrame) -> DataFrame:
    """One row per seller key."""
    return _dimension(keyed, "seller_key", DIM_SELLER_COLUMNS)


def dim_supplier(keyed: DataFrame) -> DataFrame:
    """One row per supplier key."""
    return _dimension(keyed, "supplier_key", DIM_SUPPLIER_COLUMNS)


def dim_product(keyed: DataFrame) -> DataFrame:
    """One row per product key, with price, rating, reviews and the supplier's key."""
    return _dimension(keyed, "product_key", DIM_PRODUCT_COLUMNS)


def dim_store(keyed: DataFrame) -> DataFrame:
    """One row per store key."""
    return _dimension(keyed, "store_key", DIM_STORE_COLUMNS)


def dim_date(keyed: DataFrame) -> DataFrame:
    """One row per sale date that occurs (not a calendar), plus one all-NULL
    row when some sale has no valid date."""
    days = keyed.select(F.col("sale_date").alias("full_date")).distinct()
    parts = date_parts(F.col("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        *[v.alias(k) for k, v in parts.items()],
    )


def fact_sales(keyed: DataFrame) -> DataFrame:
    """One row per staged line: sale id, six keys and the two measures."""
    return keyed.select(
        sale_id(F.col("id")).alias("source_sale_id"),
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        "supplier_key",
        "date_key",
        "sale_quantity",
        "sale_total_price",
    )


def star_tables(staged: DataFrame) -> dict[str, DataFrame]:
    """The seven star tables, in publishing order."""
    keyed = assign_keys(staged)
    return {
        "dim_customer": dim_customer(keyed),
        "dim_seller": dim_seller(keyed),
        "dim_supplier": dim_supplier(keyed),
        "dim_product": dim_product(keyed),
        "dim_store": dim_store(keyed),
        "dim_date": dim_date(keyed),
        "fact_sales": fact_sales(keyed),
    }


def build_star_schema_job(store, *, concurrency: int = 4) -> DataFrame:
    """The modelling job: read the stored staging table once, publish the star.

    Every table is built from the stored staging table, so each reads only
    the columns it needs and the staging work is never repeated. The seven
    tables are independent and are written up to ``concurrency`` at a time.
    Each table is replaced whole; the returned rows are the stored row
    counts.
    """
    staged = store.read(STAGING_TABLE)
    return publish(store, star_tables(staged), concurrency=concurrency)


# ---------------------------------------------------------------------------
# Queries over a folder of Parquet tables.


def _keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_keys(staged_extract(spark, source_dir))


def assign_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged line's id with its five hash keys and date key."""
    return _keyed(spark, source_dir).select(
        "id", "customer_key", "seller_key", "product_key", "store_key", "supplier_key", "date_key"
    )


def surrogate_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct customer natural key with its hash key."""
    tuples = staged_extract(spark, source_dir).select(*CUSTOMER_NATURAL_KEY).distinct()
    return tuples.withColumn("customer_key", surrogate_key(*CUSTOMER_NATURAL_KEY))


def surrogate_key_unambiguous_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct customer natural key with a key that never merges tuples."""
    tuples = staged_extract(spark, source_dir).select(*CUSTOMER_NATURAL_KEY).distinct()
    return tuples.withColumn("customer_key", unambiguous_key(*CUSTOMER_NATURAL_KEY))


def date_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct sale-date text with its parsed date and integer key."""
    from starmart.functions.dates import parse_mdy_date

    texts = read_extract(spark, source_dir).select(F.col("sale_date").alias("sale_date_text")).distinct()
    parsed = parse_mdy_date(F.col("sale_date_text"))
    return texts.select("sale_date_text", parsed.alias("sale_date"), date_key(parsed).alias("date_key"))


def date_parts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, quarter, month and day of every distinct valid sale date."""
    days = staged_extract(spark, source_dir).where(F.col("sale_date").isNotNull())
    days = days.select(F.col("sale_date").alias("full_date")).distinct()
    parts = date_parts(F.col("full_date"))
    return days.select("full_date", *[v.alias(k) for k, v in parts.items()])


def dedup_by_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One deterministic staged row per customer e-mail."""
    staged = staged_extract(spark, source_dir).select(
        "id", "customer_email", "customer_first_name", "customer_last_name", "customer_age", "customer_country"
    )
    columns = ["id", "customer_first_name", "customer_last_name", "customer_age", "customer_country"]
    return dedup_by_key(
        staged.withColumn("_sale_id", sale_id(F.col("id"))),
        "customer_email",
        order=[F.col("_sale_id")],
        columns=columns,
    )


def dim_customer_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension of the staged extract in ``source_dir``."""
    return dim_customer(_keyed(spark, source_dir))


def dim_seller_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension of the staged extract in ``source_dir``."""
    return dim_seller(_keyed(spark, source_dir))


def dim_supplier_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier dimension of the staged extract in ``source_dir``."""
    return dim_supplier(_keyed(spark, source_dir))


def dim_product_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of the staged extract in ``source_dir``."""
    return dim_product(_keyed(spark, source_dir))


def dim_store_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension of the staged extract in ``source_dir``."""
    return dim_store(_keyed(spark, source_dir))


def dim_date_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension (dates that occur) of the staged extract in ``source_dir``."""
    return dim_date(_keyed(spark, source_dir))


def fact_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of the staged extract in ``source_dir``: one row per line."""
    return fact_sales(_keyed(spark, source_dir))


def product_attribute_drift(keyed: DataFrame) -> DataFrame:
    """Per product key: how much its sale lines disagree on price, rating and reviews.

    The product dimension keeps one row per key, so differing prices,
    ratings and review counts on other lines are dropped there; this report
    shows the spread the kept row hides. Lines that agree are counted together
    first, so the exact distinct counts see one row per variant.
    """
    variants = keyed.groupBy("product_key", "product_price", "product_rating", "product_reviews").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return variants.groupBy("product_key").agg(
        F.sum("_lines").cast("bigint").alias("sale_lines"),
        F.count_distinct("product_price").cast("bigint").alias("distinct_prices"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.count_distinct("product_rating").cast("bigint").alias("distinct_ratings"),
        F.min("product_rating").alias("min_rating"),
        F.max("product_rating").alias("max_rating"),
        F.count_distinct("product_reviews").cast("bigint").alias("distinct_review_counts"),
    )


def product_attribute_drift_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price, rating and review spread per product key of the staged extract."""
    return product_attribute_drift(_keyed(spark, source_dir))


def product_history(keyed: DataFrame) -> DataFrame:
    """One row per period in which a product's price, rating and review count held.

    The state of a product on a day is that of its sale line with the smallest
    id. Sale days in a row with the same state are one version; it ends on the
    day before the next one starts, and the last has no end. Lines are reduced
    to one per product and day first, so a window holds a product's sale days.
    """
    state = ["product_price", "product_rating", "product_reviews"]
    line = F.struct(sale_id(F.col("id")).alias("id"), *state)
    days = keyed.where("sale_date is not null").groupBy("product_key", "sale_date").agg(F.min(line).alias("line"))
    days = days.select("product_key", F.col("sale_date").alias("valid_from"), F.struct(*[f"line.{c}" for c in state]).alias("state"))
    along = Window.partitionBy("product_key").orderBy("valid_from")
    # A first day has no earlier state at all, which differs from any state.
    changes = days.withColumn("before", F.lag("state").over(along)).where("not state <=> before")
    return changes.select(
        "product_key",
        F.row_number().over(along).alias("version"),
        "state.*",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(along), 1).alias("valid_to"),
    )


def build_product_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product history of the staged extract and read it back."""
    store = FolderStore(spark, new_run_dir(spark, "product-history"))
    store.write("dim_product_history", product_history(_keyed(spark, source_dir)))
    return store.read("dim_product_history")
