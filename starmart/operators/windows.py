"""Window-style operators that stay distributed.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one
task, and a window partitioned by a low-cardinality column puts a hot group
into one task. These operators give the same answers without either:

* :func:`rank_by` ranks by a measure through ranges of its distinct values;
  only the totals per range, one row per partition, are ordered globally.
* :func:`partition_total` and :func:`partition_count` aggregate per group
  (with map-side combining) and join the totals back null-safely.
* Join-backs split keys held by many rows over several tasks, so a value
  or group holding a third of the rows is never one task's work.
* :func:`lag_by` is for short, bounded series such as months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import r2_total, total
from starmart.operators.joins import join_per_key
from starmart.session import materialize

def value_ranks(
    df: DataFrame, measure: str, name: str, *, descending: bool = True, nulls_first: bool | None = None
) -> DataFrame:
    """One row per distinct value of ``measure`` (``_v``) with its rank ``name``
    and its number of rows (``_n``).

    The rank of a value is one plus the number of rows ordered before it.
    Rows are counted per distinct value first, with map-side combining. The
    distinct values are then partitioned by range and written with the number
    of their partition. The rows of all earlier partitions and a running sum
    within the own one add up to the rank.
    """
    if nulls_first is None:
        nulls_first = not descending
    value = F.col("_v")
    if descending:
        order = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    else:
        order = value.asc_nulls_first() if nulls_first else value.asc_nulls_last()
    counts = df.groupBy(F.col(measure).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(counts.repartitionByRange(order).withColumn("_b", F.spark_partition_id()), "ranks")
    # One row per partition, so this window stays small.
    before = F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")
    offsets = placed.groupBy("_b").agg(F.sum("_n").alias("_n")).select("_b", before.alias("_off"))
    inside = F.sum("_n").over(Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        placed.withColumn("_in", inside - F.col("_n"))
        .join(offsets, "_b")
        .select("_v", (F.lit(1) + F.col("_off") + F.col("_in")).cast("bigint").alias(name), "_n")
    )


def rank_by(
    df: DataFrame,
    measure: str,
    name: str,
    *,
    descending: bool = True,
    nulls_first: bool | None = None,
) -> DataFrame:
    """Add ``name``: rank with gaps of each row by ``measure``.

    Ties share a rank and the next rank skips, as SQL ``rank()``. Descending
    ranks put NULLs last and ascending ranks NULLs first unless
    ``nulls_first`` says otherwise. The result is exact and of type bigint.
    See :func:`value_ranks`; the ranks are joined back on the value, with
    values held by many rows split over several tasks
    (:func:`starmart.operators.joins.join_per_key`).
    """
    return rank_many(df, [(measure, name, descending, nulls_first)])


def rank_many(
    df: DataFrame,
    specs: Sequence[tuple[str, str, bool, bool | None]],
) -> DataFrame:
    """Add several ranks of ``df``, each ``(measure, name, descending, nulls_first)``.

    Every rank table is computed from ``df`` itself, not from the previous
    rank's output, so the plans stay flat. A descending rank with NULLs
    last and an ascending rank with NULLs first of the same measure share
    one rank table: the ascending rank of a value is two plus the NULL and
    non-NULL row counts, less its descending rank and its own rows.
    """
    specs = [(m, n, d, (not d) if nf is None else nf) for m, n, d, nf in specs]
    mirrored = {}
    for m, n, d, nf in specs:
        if not d and nf:
            twin = next((s for s in specs if s[0] == m and s[2] and not s[3]), None)
            if twin is not None:
                mirrored[n] = twin[1]
    out = df
    for measure, name, descending, nulls_first in specs:
        if name in mirrored:
            continue
        ranks = value_ranks(df, measure, name, descending=descending, nulls_first=nulls_first)
        for other, source in mirrored.items():
            if source == name:
                ranks = ranks.withColumn(other, _mirror_rank(df, measure, F.col(name)))
        out = join_per_key(out, ranks, [measure], ["_v"], "_n")
    return out


def _mirror_rank(df: DataFrame, measure: str, descending_rank: Column) -> Column:
    """Ascending rank (NULLs first) from the descending rank (NULLs last) of a
    rank table with ``_v`` and ``_n``."""
    value = F.col(measure)
    counts = df.agg(
        F.struct(
            F.count(F.when(value.isNull(), 1)).alias("nulls"),
            F.count(value).alias("valued"),
        )
    ).scalar()
    ascending = F.lit(2) + counts.getField("nulls") + counts.getField("valued") - descending_rank - F.col("_n")
    return F.when(F.col("_v").isNull(), F.lit(1)).otherwise(ascending).cast("bigint")


def partition_total(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    name: str,
    *,
    money: bool = True,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``measure`` over rows sharing ``keys``.

    NULL key values form their own group. With ``money`` the sum is exact
    and rounded to cents. The totals are aggregated with map-side combining
    and joined back with null-safe equality, so a group holding a third of
    the rows is never gathered into one task. ``source`` (default ``df``)
    is the frame the totals are taken from, when ``df`` carries the same
    rows with extra columns (such as ranks).
    """
    value = r2_total(total(measure)) if money else F.sum(measure)
    return _attach_group_value(df, keys, value, name, source)


def partition_count(
    df: DataFrame, keys: Sequence[str], name: str, *, source: DataFrame | None = None
) -> DataFrame:
    """Add ``name``: the number of rows sharing ``keys`` (NULLs grouped together)."""
    return _attach_group_value(df, keys, F.count(F.lit(1)), name, source)


def _attach_group_value(
    df: DataFrame, keys: Sequence[str], aggregate: Column, name: str, source: DataFrame | None
) -> DataFrame:
    base = df if source is None else source
    groups = base.groupBy(*keys).agg(aggregate.alias(name), F.count(F.lit(1)).alias("_rows"))
    return join_per_key(df, groups, list(keys), list(keys), "_rows")


def lag_by(df: DataFrame, order: Sequence[str], measure: str, name: str) -> DataFrame:
    """Add ``name``: ``measure`` of the previous row in ``order``.

    This is a single ordered window, meant for short series with a bounded
    number of rows (months, days); the first row gets NULL. Order columns
    sort ascending with NULLs first.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order]
    return df.withColumn(name, F.lag(measure).over(Window.orderBy(*ordering)))
