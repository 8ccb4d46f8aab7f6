"""Joins of a fact table to its dimensions, and whole-table scalars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_fact_dim(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner many-to-one join on a shared key; NULL keys never match.

    No broadcast is forced: dimensions can be as large as the fact. AQE
    turns the join into a broadcast at run time when the dimension side is
    measured to be small, and splits skewed keys otherwise.
    """
    return fact.join(dim, on=key, how="inner")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Join the fact to several dimensions, each on the fact's own key.

    ``dims`` holds ``(dimension, key, columns)``; only ``key`` and
    ``columns`` are taken from each dimension, so a dimension column that
    shares a name with a fact column (a product's own supplier key) never
    replaces the fact's.

    A key with more rows than an average shuffle partition is split into parts
    of a quarter of that size. Its rows are dealt out by a hash of the whole
    row, and its dimension row is repeated per part.
    """
    parts = [_parts_of_frequent_keys(fact, key)[F.col(key)] for _, key, _ in dims]
    spot = F.xxhash64(*fact.columns)
    out = fact.withColumns({f"_part{i}": F.coalesce(F.pmod(spot, n), F.lit(0)) for i, n in enumerate(parts)})
    for i, (dim, key, columns) in enumerate(dims):
        copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(parts[i], F.lit(1)) - 1))
        repeated = dim.select(key, *columns, copies.alias(f"_part{i}"))
        out = out.join(repeated, on=[key, f"_part{i}"], how="inner").drop(f"_part{i}")
    return out


def _parts_of_frequent_keys(rows: DataFrame, key: str) -> Column:
    """A map from each key with more ``rows`` than an average shuffle partition to the parts it is split into.

    As a value and not as a table to join, it leaves Spark's estimate of a
    dimension's size as it is, so small dimensions are still broadcast.
    """
    partitions = _shuffle_partitions(rows)
    total = rows.agg(F.count(F.lit(1))).scalar()
    sizes = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(4 * F.col("_n") * partitions / total)
    frequent = sizes.where(F.col("_n") * partitions > total).select(F.struct(key, parts).alias("_entry"))
    return frequent.agg(F.map_from_entries(F.collect_list("_entry"))).scalar()


def attach_scalar(df: DataFrame, statistic: Column, name: str, default: float | None = None) -> DataFrame:
    """Put one whole-table statistic on every row, or ``default`` when it is NULL.

    ``statistic`` is a scalar subquery (``other.agg(...).scalar()``): Spark
    evaluates it once and ships the single value to every task.
    """
    value = statistic if default is None else F.coalesce(statistic, F.lit(default))
    return df.withColumn(name, value)


def join_per_key(
    rows: DataFrame, table: DataFrame, row_keys: Sequence[str], table_keys: Sequence[str], counts: str
) -> DataFrame:
    """Inner-join ``rows`` to ``table``, which has one row per key, NULL-safely.

    ``table[counts]`` holds how many of ``rows`` carry each key. A key with
    more rows than an average shuffle partition is split into parts of a
    quarter of that size, so that they spread evenly: its rows are dealt out by
    a hash of the whole row and its table row is repeated per part. There are
    fewer such keys than shuffle partitions, so their list is sent to every
    task. The columns of ``table`` other than keys and ``counts`` are added.
    """
    partitions = _shuffle_partitions(rows)
    total = table.agg(F.sum(counts)).scalar()
    keys = [f"_k{i}" for i in range(len(table_keys))]
    sized = table.withColumnsRenamed(dict(zip(table_keys, keys)))
    hot_key = F.col(counts) * partitions > total
    parts = F.when(hot_key, F.ceil(4 * F.col(counts) * partitions / total)).otherwise(1).cast("bigint")
    split = sized.where(hot_key).select(
        *[F.col(k).alias(f"_h{k}") for k in keys], parts.alias("_parts")
    )
    spot = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.coalesce("_parts", F.lit(1)))
    hot = F.lit(True)
    same = F.col("_part") == F.col("_copy")
    for r, k in zip(row_keys, keys):
        hot = hot & F.col(r).eqNullSafe(F.col(f"_h{k}"))
        same = same & F.col(r).eqNullSafe(F.col(k))
    dealt = rows.join(F.broadcast(split), hot, "left").select(*rows.columns, spot.alias("_part"))
    repeated = sized.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    ).drop(counts)
    return dealt.join(repeated, same, "inner").drop("_part", "_copy", *keys)


def _shuffle_partitions(df: DataFrame) -> int:
    try:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return df.sparkSession.sparkContext.defaultParallelism
