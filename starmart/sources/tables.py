"""Reading named tables from a folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """The path of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps column pruning and filter push-down at the scan, so a
    query reads only the columns and row groups it needs.
    """
    return spark.read.parquet(table_path(folder, name))




class TableSet(Mapping):
    """Named tables of one folder, opened on first use.

    Opening a Parquet table lists its files and reads a footer, so a query
    that needs two tables of a star opens only those two.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Mapping[str, str]):
        self._spark = spark
        self._folder = folder
        self._names = dict(names)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, role: str) -> DataFrame:
        if role not in self._open:
            self._open[role] = read_table(self._spark, self._folder, self._names[role])
        return self._open[role]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
