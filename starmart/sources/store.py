"""Table stores: where jobs publish tables and read them back.

A store holds named tables and replaces a table's contents on each write.
:class:`FolderStore` keeps each table as a Parquet folder. Before a table is
replaced its existing schema is compared with the new frame, so a job that
would change a table's layout fails before any old row is removed. Spark's
file commit protocol publishes a folder only when the writing job succeeds,
and a rerun replaces whatever an interrupted run left behind.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """A frame does not fit the table it would replace."""


def _layout(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_fits(existing: StructType, frame: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types agree in order."""
    if _layout(existing) != _layout(frame):
        raise SchemaMismatch(
            f"table {table}: stored columns {_layout(existing)} do not fit frame columns {_layout(frame)}"
        )


class FolderStore:
    """Tables as Parquet folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str, *, check_schema: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.check_schema = check_schema

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _stored_schema(self, name: str) -> StructType | None:
        try:
            return self.spark.read.parquet(self.path(name)).schema
        except Exception as exc:  # a missing or empty folder holds no table yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def write(self, name: str, df: DataFrame, *, partition_by: Iterable[str] = (), recreate: bool = False) -> None:
        """Replace table ``name`` with the rows of ``df``, and with ``recreate`` also its layout."""
        if self.check_schema and not recreate:
            existing = self._stored_schema(name)
            if existing is not None:
                check_fits(existing, df.schema, name)
        writer = df.write.mode("overwrite")
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def count(self, name: str) -> DataFrame:
        """One row: ``table_name`` and the rows the stored table holds."""
        return self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )


def publish(
    store, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], *, concurrency: int = 1, recreate: bool = False
) -> DataFrame:
    """Write tables, replacing earlier contents, and count what was written.

    A table is a DataFrame, or a function that builds one; a builder runs
    in the writing thread, so work done while building (such as writing
    intermediate results) also overlaps with other tables.

    With ``concurrency`` 1 the tables are written one after another in the
    given order. A larger value submits up to that many independent table
    writes at once, so small tables do not leave the cluster idle; a failed
    write still fails the call after the others finish.

    ``recreate`` also replaces tables whose stored layout differs.

    Returns one row per table, ``table_name`` and ``row_count``, in the
    given order, where the count is taken from the stored table, not from
    the plan that wrote it.
    """
    def write(item):
        name, table = item
        options = {"recreate": True} if recreate else {}
        store.write(name, table() if callable(table) else table, **options)
        log.info("wrote table %s", name)

    if concurrency <= 1:
        for item in tables.items():
            write(item)
    else:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for future in [pool.submit(write, item) for item in tables.items()]:
                future.result()
    counts = [store.count(name) for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
