"""Staging: from raw all-text sale lines to the typed staging table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mdy_date
from starmart.functions.numbers import is_blank_text, parse_integer_text, parse_number_text
from starmart.operators.columns import cast_columns, normalize_headers, parse_date_columns
from starmart.schema import DATE_COLUMNS, EXTRACT_COLUMNS, NUMERIC_TYPES
from starmart.session import materialize, new_run_dir
from starmart.sources.store import FolderStore
from starmart.sources.tables import read_table

log = logging.getLogger(__name__)

STAGING_TABLE = "mock_data"
QUARANTINE_TABLE = "quarantined_sales"

# Repeats of one line that a task writes at a time.
REPEATS = 10_000


def stage_sales(raw: DataFrame) -> DataFrame:
    """Canonical names, typed numbers and dates; no row is dropped.

    One projection over the raw lines: the eleven numeric columns are read
    leniently (malformed text becomes NULL), the three dates as
    month/day/year, and every other column keeps its text exactly. Columns
    beyond the known ones pass through.
    """
    named = normalize_headers(raw)
    typed = {name: parse_number_text(F.col(name), t) for name, t in NUMERIC_TYPES.items()}
    typed.update({name: parse_mdy_date(F.col(name)) for name in DATE_COLUMNS})
    return named.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in named.columns])


def sale_id(id_text) -> F.Column:
    """The sale line's ``id`` as a bigint, read by the lenient integer rule."""
    return parse_integer_text(id_text, "bigint")


def staging_cast_failures(raw: DataFrame) -> DataFrame:
    """Per typed column: values missing in the input and values rejected as malformed.

    ``missing`` counts NULL, empty and white-space-only input; ``rejected``
    counts other input whose typed value is NULL. One aggregation pass over
    the lines (combined per task before the shuffle), then one row per
    column.
    """
    named = normalize_headers(raw)
    typed = {name: parse_number_text(F.col(name), t) for name, t in NUMERIC_TYPES.items()}
    typed.update({name: parse_mdy_date(F.col(name)) for name in DATE_COLUMNS})
    columns = list(NUMERIC_TYPES) + list(DATE_COLUMNS)
    sums = []
    for name in columns:
        blank = is_blank_text(F.col(name))
        sums.append(F.sum(F.when(blank, 1).otherwise(0)).cast("bigint").alias(f"m_{name}"))
        sums.append(
            F.sum(F.when(~blank & typed[name].isNull(), 1).otherwise(0)).cast("bigint").alias(f"r_{name}")
        )
    totals = named.agg(*sums)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.coalesce(F.col(f"m_{name}"), F.lit(0)).cast("bigint").alias("missing"),
                    F.coalesce(F.col(f"r_{name}"), F.lit(0)).cast("bigint").alias("rejected"),
                )
                for name in columns
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")




def parse_sale_dates(raw: DataFrame) -> DataFrame:
    """``id`` and the three date columns, parsed."""
    named = normalize_headers(raw)
    return parse_date_columns(named.select("id", *DATE_COLUMNS), DATE_COLUMNS)


def load_sales_extract_job(raw: DataFrame, store) -> DataFrame:
    """The load job: stage raw lines and replace the staging table.

    Returns the staging table as stored, and logs its row count, read from
    the stored table (for Parquet, from file metadata).
    """
    store.write(STAGING_TABLE, stage_sales(raw))
    stored = store.read(STAGING_TABLE)
    log.info("staging table %s written: %d rows", STAGING_TABLE, stored.count())
    return stored


def quarantine_sales_lines_job(raw: DataFrame, store) -> DataFrame:
    """The load job for a dirty feed: stage each usable line once and set the others aside.

    A line is unusable if its sale date, quantity or total is missing or
    malformed. Lines with equal text in every column are repeats, all but
    one. Both kinds go to the quarantine table, as they came and with their
    ``reasons``. That table is returned.

    Lines are counted by a hash first, so only those that share theirs are
    grouped by their whole text. Equal lines are counted, not gathered, and the
    repeats of a line are written by as many tasks as their number asks for.
    """
    needed = {
        "sale_date": parse_mdy_date(F.col("sale_date")),
        **{name: parse_number_text(F.col(name), NUMERIC_TYPES[name]) for name in ("sale_quantity", "sale_total_price")},
    }
    reasons = F.concat_ws(",", *[F.when(value.isNull(), F.lit(name)) for name, value in needed.items()])
    named = normalize_headers(raw).select(*EXTRACT_COLUMNS)
    hashed = named.withColumn("_hash", F.xxhash64(*EXTRACT_COLUMNS))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1")
    shared = materialize(shared.select("_hash"), "shared-hashes")
    groups = hashed.join(shared, "_hash", "left_semi").groupBy(*EXTRACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    groups = materialize(groups.withColumn("reasons", reasons), "lines")
    columns = [*EXTRACT_COLUMNS, "reasons"]
    single = hashed.join(shared, "_hash", "left_anti").withColumn("reasons", reasons)
    lines = single.select(columns).union(groups.select(columns))
    store.write(STAGING_TABLE, stage_sales(lines.where("reasons = ''").select(*EXTRACT_COLUMNS)))

    start = F.explode(F.sequence(F.lit(2).cast("bigint"), "_copies", F.lit(REPEATS).cast("bigint")))
    blocks = groups.where("_copies > 1").withColumn("_start", start).repartition("id", "_start")
    copies = F.explode(F.sequence("_start", F.least(F.col("_start") + REPEATS - 1, "_copies")))
    repeats = blocks.withColumn("_copy", copies).withColumn(
        "reasons", F.concat_ws(",", F.nullif("reasons", F.lit("")), F.lit("repeat"))
    )
    store.write(QUARANTINE_TABLE, lines.where("reasons <> ''").union(repeats.select(columns)))
    for table in (STAGING_TABLE, QUARANTINE_TABLE):
        log.info("table %s written: %d rows", table, store.read(table).count())
    return store.read(QUARANTINE_TABLE)


# ---------------------------------------------------------------------------
# Queries over a folder of Parquet tables.


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw extract: all 50 columns as text."""
    return read_table(spark, source_dir, "sales_extract").select(*EXTRACT_COLUMNS)


def staged_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract in ``source_dir`` staged as in :func:`stage_sales`."""
    return stage_sales(read_extract(spark, source_dir))


def stage_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed staging table of the sales extract."""
    return staged_extract(spark, source_dir)


def cast_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id`` and the eleven numeric extract columns, typed leniently."""
    df = read_extract(spark, source_dir)
    return cast_columns(df.select("id", *NUMERIC_TYPES), NUMERIC_TYPES).select(
        "id",
        "customer_age",
        "product_price",
        "product_quantity",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
        "sale_quantity",
        "sale_total_price",
        "product_weight",
        "product_rating",
        "product_reviews",
    )


def parse_dates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id`` and the three extract dates, parsed."""
    return parse_sale_dates(read_extract(spark, source_dir))


def staging_cast_failures_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and rejected values per typed staging column."""
    return staging_cast_failures(read_extract(spark, source_dir))


def project_rename_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source identifiers and sale date of staged sales, renamed as in the fact."""
    from starmart.operators.columns import project_rename

    return project_rename(
        staged_extract(spark, source_dir),
        {
            "source_sale_id": "id",
            "source_customer_id": "sale_customer_id",
            "source_seller_id": "sale_seller_id",
            "source_product_id": "sale_product_id",
            "full_date": "sale_date",
        },
    )


def derive_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sale lines with a unit price: total over quantity, rounded to cents."""
    from starmart.functions.money import exact, r2
    from starmart.operators.columns import derive_columns

    staged = staged_extract(spark, source_dir).select("id", "sale_quantity", "sale_total_price")
    price = F.try_divide(exact("sale_total_price"), F.col("sale_quantity").cast("decimal(10,0)"))
    rough = F.round(F.try_divide("sale_total_price", "sale_quantity"), 2)
    unit = F.when(F.col("sale_quantity") != 0, F.coalesce(r2(price), rough))
    return derive_columns(staged, {"unit_price": unit})


def quarantine_sales_lines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of the extract that were set aside, with their reasons."""
    store = FolderStore(spark, new_run_dir(spark, "quarantine"))
    return quarantine_sales_lines_job(read_extract(spark, source_dir), store)
