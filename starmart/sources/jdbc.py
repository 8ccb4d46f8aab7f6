"""Relational databases over JDBC.

Connection settings come from the caller or from environment variables
named by the caller; nothing has a built-in default. Reads can be split
into parallel range partitions on a numeric or text column, and writes either keep
the target table's definition (truncate and insert) or drop and recreate it
with engine-specific table options, inserting in batches.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.store import check_fits


@dataclass(frozen=True)
class JdbcConnection:
    """URL, credentials and driver class of one database."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_env(cls, prefix: str, driver: str | None = None) -> "JdbcConnection":
        """Settings from ``<prefix>_URL``, ``<prefix>_USER`` and ``<prefix>_PASSWORD``.

        A missing URL is an error: there is no default database.
        """
        url = os.environ.get(f"{prefix}_URL")
        if not url:
            raise KeyError(f"{prefix}_URL is not set")
        return cls(
            url=url,
            user=os.environ.get(f"{prefix}_USER"),
            password=os.environ.get(f"{prefix}_PASSWORD"),
            driver=driver,
        )

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def read_options(
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Reader options for one table, split into range partitions when given a column."""
    opts = {"dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel range reads when asked.

    Without explicit bounds on a partition column, the bounds are read from
    the table first (one small ``min``/``max`` query). Range partitions only
    split the work: every row is read exactly once.
    """
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        bounds = (
            spark.read.format("jdbc")
            .options(**conn.options(), dbtable=table)
            .load()
            .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
            .first()
        )
        lower_bound = int(bounds["lo"]) if bounds["lo"] is not None else 0
        upper_bound = int(bounds["hi"]) + 1 if bounds["hi"] is not None else 1
    opts = read_options(
        table,
        partition_column=partition_column,
        lower_bound=lower_bound,
        upper_bound=upper_bound,
        num_partitions=num_partitions,
        fetch_size=fetch_size,
    )
    return spark.read.format("jdbc").options(**conn.options(), **opts).load()


def hex_cuts(parts: int) -> list[str]:
    """Cut points that split hexadecimal hash keys into about equal ``parts``."""
    return [f"{i * 16**8 // parts:08x}" for i in range(1, parts)]


def range_predicates(column: str, cuts: Sequence[str]) -> list[str]:
    """SQL conditions that split a text column at ``cuts``; every row, NULL included, meets exactly one."""
    points = ["'" + cut.replace("'", "''") + "'" for cut in sorted(set(cuts))]
    if not points:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(points, points[1:])]
    return [f"{column} < {points[0]} OR {column} IS NULL", *between, f"{column} >= {points[-1]}"]


def read_jdbc_by_text(spark: SparkSession, conn: JdbcConnection, table: str, column: str, cuts: Sequence[str]) -> DataFrame:
    """Read a whole table in parallel, one range of the text ``column`` per task."""
    properties = {k: v for k, v in conn.options().items() if k != "url"}
    return spark.read.jdbc(conn.url, table, predicates=range_predicates(column, cuts), properties=properties)


def existing_schema(spark: SparkSession, conn: JdbcConnection, table: str):
    """The stored table's schema, or None when the table does not exist."""
    try:
        return (
            spark.read.format("jdbc")
            .options(**conn.options(), query=f"SELECT * FROM {table} WHERE 1 = 0")
            .load()
            .schema
        )
    except Exception as exc:
        text = str(exc).lower()
        if "does not exist" in text or "not found" in text or "no such table" in text:
            return None
        raise


def truncate_options(table: str, batch_size: int = 10_000, num_partitions: int | None = None) -> dict[str, str]:
    """Writer options that empty a table and keep its definition."""
    opts = {"dbtable": table, "truncate": "true", "batchsize": str(batch_size)}
    if num_partitions is not None:
        opts["numPartitions"] = str(num_partitions)
    return opts


def write_jdbc_truncate(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    *,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
    schema_fits=check_fits,
) -> None:
    """Replace a table's rows and keep its definition (types, grants, indexes).

    The stored schema is checked first: a frame that does not fit fails the
    job before the table is emptied. ``num_partitions`` caps the number of
    concurrent connections.
    """
    stored = existing_schema(df.sparkSession, conn, table)
    if stored is not None:
        schema_fits(stored, df.schema, table)
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .options(**conn.options(), **truncate_options(table, batch_size, num_partitions))
        .save()
    )


def recreate_options(
    table: str, table_options: str | None, batch_size: int = 10_000, num_partitions: int | None = None
) -> dict[str, str]:
    """Writer options that drop and recreate a table with ``table_options``."""
    opts = {"dbtable": table, "truncate": "false", "batchsize": str(batch_size)}
    if table_options:
        opts["createTableOptions"] = table_options
    if num_partitions is not None:
        opts["numPartitions"] = str(num_partitions)
    return opts


def write_jdbc_recreate(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    *,
    table_options: str | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Drop and recreate a table from the frame's columns, then insert in batches.

    ``table_options`` is appended to ``CREATE TABLE`` (for a column store,
    an engine clause such as an unsorted MergeTree).
    """
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .options(**conn.options(), **recreate_options(table, table_options, batch_size, num_partitions))
        .save()
    )


# Engine clause used for reporting tables in a column-store database:
# an unsorted MergeTree.
UNSORTED_MERGE_TREE = "ENGINE = MergeTree() ORDER BY tuple()"


class JdbcStore:
    """A table store in a database; see :class:`starmart.sources.store.FolderStore`.

    ``hash_keys`` names a column of hexadecimal keys for tables that are to be
    read in ``num_partitions`` parallel parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        conn: JdbcConnection,
        *,
        recreate: bool = False,
        table_options: str | None = None,
        batch_size: int = 10_000,
        num_partitions: int | None = None,
        hash_keys: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.conn = conn
        self.recreate = recreate
        self.table_options = table_options
        self.batch_size = batch_size
        self.num_partitions = num_partitions
        self.hash_keys = hash_keys or {}

    def write(self, name: str, df: DataFrame, *, recreate: bool = False) -> None:
        if self.recreate or recreate:
            write_jdbc_recreate(
                df,
                self.conn,
                name,
                table_options=self.table_options,
                batch_size=self.batch_size,
                num_partitions=self.num_partitions,
            )
        else:
            write_jdbc_truncate(
                df, self.conn, name, batch_size=self.batch_size, num_partitions=self.num_partitions
            )

    def read(self, name: str) -> DataFrame:
        if name in self.hash_keys and self.num_partitions:
            return read_jdbc_by_text(self.spark, self.conn, name, self.hash_keys[name], hex_cuts(self.num_partitions))
        return read_jdbc(self.spark, self.conn, name)

    def count(self, name: str) -> DataFrame:
        return self.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
