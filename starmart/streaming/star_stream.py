"""Keep the star schema up to date while sale lines arrive.

Every batch adds its lines to the staging table and the fact, each in a folder
of its own, and merges them into the dimensions. The fact of a batch is written
last and makes the batch visible. A batch that is repeated after a stop
replaces what its first run wrote, so no line is lost or counted twice.

A dimension has two slots. A batch reads the slot of the batch before it and
writes the other one, so readers and repeated batches find the earlier state
whole. Work grows with the new lines and the dimensions, not with the fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.aggregates import dedup_by_key
from starmart.operators.joins import join_star
from starmart.plans.staging import STAGING_TABLE
from starmart.plans.star import HASHED_DIMENSIONS, assign_keys, dim_date, dimension_lines, fact_sales


def _slot(folder: str, name: str, batch: int) -> str:
    return f"{folder}/{name}/slot={batch % 2}"


def update_star(staged: DataFrame, batch: int, folder: str) -> None:
    """Bring the seven star tables in ``folder`` up to date with the staged lines of one batch.

    Batches are numbered from 0 without gaps.
    """
    spark = staged.sparkSession
    lines = f"{folder}/{STAGING_TABLE}/batch={batch}"
    staged.write.mode("overwrite").parquet(lines)
    keyed = assign_keys(spark.read.parquet(lines))

    def merge(name: str) -> None:
        if name == "dim_date":
            new = dim_date(keyed)
        else:
            new = dimension_lines(keyed, *HASHED_DIMENSIONS[name])
        if batch:
            new = new.unionByName(spark.read.parquet(_slot(folder, name, batch - 1)))
        # The sale id is the first of the compared columns.
        merged = new.distinct() if name == "dim_date" else dedup_by_key(new, new.columns[0], order=[])
        merged.write.mode("overwrite").parquet(_slot(folder, name, batch))

    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(merge, [*HASHED_DIMENSIONS, "dim_date"]))
    fact_sales(keyed).write.mode("overwrite").parquet(f"{folder}/fact_sales/batch={batch}")


def run_star_stream(staged: DataFrame, folder: str, checkpoint_dir: str, *, until_caught_up: bool = True):
    """Update the star schema in ``folder`` from a stream of staged sale lines.

    With ``until_caught_up`` the job takes in everything present now and stops;
    the next run goes on from the progress recorded in ``checkpoint_dir``.
    """
    writer = staged.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda lines, batch: update_star(lines, batch, folder))
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven star tables as of the last whole batch."""
    facts = spark.read.parquet(f"{folder}/fact_sales")
    batch = facts.agg(F.max("batch")).first()[0] or 0
    names = [*HASHED_DIMENSIONS, "dim_date"]
    star = {name: spark.read.parquet(_slot(folder, name, batch)).drop("_sale_id") for name in names}
    return star | {"fact_sales": facts.where(F.col("batch") <= batch).drop("batch")}


def sales_with_attributes(star: dict[str, DataFrame], attributes: dict[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Every row of the fact with ``attributes``, a key and columns per dimension, and its year and month.

    Hash keys are joined as bytes, which take half the room of their text.
    """
    fact = star["fact_sales"]
    keys = [key for key, _ in HASHED_DIMENSIONS.values()]
    dims = [(star[name].withColumn(key, F.unhex(key)), key, columns) for name, (key, columns) in attributes.items()]
    rows = join_star(fact.withColumns({key: F.unhex(key) for key in keys}), dims)
    rows = rows.join(star["dim_date"].select("date_key", "year", "month"), "date_key", "left")
    rows = rows.withColumns({key: F.lower(F.hex(key)) for key in keys})
    return rows.select(*fact.columns, *[c for _, columns in attributes.values() for c in columns], "year", "month")
