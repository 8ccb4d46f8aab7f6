"""Jobs that publish tables: load, model, report and the whole refresh.

Each job writes whole tables into a store, replacing earlier contents, and
returns one row per written table with the row count read back from the
store. Every stage reads the previous stage's *written* tables, so a lost
executor never forces a rerun of earlier stages and a rerun of a stopped
job simply replaces what it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.marts import published_star, sales_mart_builders
from starmart.plans.staging import STAGING_TABLE, load_sales_extract_job, read_extract
from starmart.plans.star import build_star_schema_job
from starmart.session import new_run_dir
from starmart.sources.store import FolderStore, publish
from starmart.sources.tables import read_table

# Tables a reporting job reads, by role, from the modelling job's output.
MODELLED_STAR = {
    "fact": "fact_sales",
    "product": "dim_product",
    "customer": "dim_customer",
    "date": "dim_date",
    "store": "dim_store",
    "supplier": "dim_supplier",
}

# The given tables of a source folder, in reporting order.
SOURCE_TABLES = (
    "sales_extract",
    "star_fact",
    "star_customer",
    "star_product",
    "star_store",
    "star_supplier",
    "star_seller",
    "star_date",
)


def load_sales_files_job(spark: SparkSession, path: str, store, *, partitions: int | None = None) -> DataFrame:
    """The load job on its native input: CSV extract files with a header.

    Every field is read as text (see :func:`starmart.sources.csv.read_csv_text`),
    staged and written as the staging table, which is returned as stored.
    A file with multi-line fields is read by one task; ``partitions`` deals
    the lines of a few large files out to so many tasks before the work.
    """
    from starmart.sources.csv import read_csv_text

    raw = read_csv_text(spark, path)
    return load_sales_extract_job(raw.repartition(partitions) if partitions else raw, store)


def build_sales_marts_job(star: dict[str, DataFrame], store, *, concurrency: int = 3) -> DataFrame:
    """The reporting job: build the six marts and publish them, up to
    ``concurrency`` at a time. A mart of another layout is replaced too."""
    return publish(store, sales_mart_builders(star), concurrency=concurrency, recreate=True)


def refresh_sales_marts_job(raw: DataFrame, store) -> DataFrame:
    """Load, model and report in order, each stage on the previous one's written tables.

    Returns 14 rows: the staging table, the seven star tables and the six
    marts, each with the rows the store holds.
    """
    load_sales_extract_job(raw, store)
    staged_count = store.count(STAGING_TABLE)
    star_counts = build_star_schema_job(store)
    star = {role: store.read(name) for role, name in MODELLED_STAR.items()}
    mart_counts = build_sales_marts_job(star, store)
    return staged_count.unionByName(star_counts).unionByName(mart_counts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (repeated and NULL rows included)."""
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def sale_year(date_key: F.Column) -> F.Column:
    """The year of a ``yyyyMMdd`` date key (integer division by 10000)."""
    return F.floor(date_key / 10000).cast("int")


def publish_fact_by_year(fact: DataFrame, folder: str) -> DataFrame:
    """Write the fact as a folder partitioned by sale year and read it back.

    Readers that filter on ``sale_year`` skip the other years' folders.
    NULL date keys go to Spark's default partition for NULL. The rows of a
    year are brought together first, which keeps files few, and a large year
    is split over several tasks.
    """
    with_year = fact.withColumn("sale_year", sale_year(F.col("date_key"))).hint("rebalance", "sale_year")
    with_year.write.mode("overwrite").partitionBy("sale_year").parquet(folder)
    spark = fact.sparkSession
    back = spark.read.schema(with_year.schema).parquet(folder)
    return back.select(*fact.columns, F.col("sale_year").cast("int").alias("sale_year"))


# ---------------------------------------------------------------------------
# Queries over a folder of Parquet tables. Jobs write into a fresh folder
# under the cluster's shared folder (``spark.checkpoint.dir``).


def _source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in SOURCE_TABLES}


def row_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every given table."""
    return row_counts(_source_tables(spark, source_dir))


def publish_tables_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the given tables to a folder store and count what was written."""
    store = FolderStore(spark, new_run_dir(spark, "publish"))
    return publish(store, _source_tables(spark, source_dir))


def publish_fact_by_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published fact, written by sale year and read back."""
    folder = new_run_dir(spark, "fact-by-year")
    return publish_fact_by_year(read_table(spark, source_dir, "star_fact"), folder)


def load_sales_extract_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load job over the extract; returns the stored staging table."""
    store = FolderStore(spark, new_run_dir(spark, "load"))
    return load_sales_extract_job(read_extract(spark, source_dir), store)


def build_star_schema_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the extract once, then publish the seven star tables."""
    store = FolderStore(spark, new_run_dir(spark, "star"))
    load_sales_extract_job(read_extract(spark, source_dir), store)
    return build_star_schema_job(store)


def build_sales_marts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six marts of the given star tables."""
    store = FolderStore(spark, new_run_dir(spark, "marts"))
    return build_sales_marts_job(published_star(spark, source_dir), store)


def refresh_sales_marts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole chain from the raw extract to published marts."""
    store = FolderStore(spark, new_run_dir(spark, "refresh"))
    return refresh_sales_marts_job(read_extract(spark, source_dir), store)
