"""Grouped aggregates and deterministic de-duplication.

All of these run as partial (map-side) aggregation followed by a final
aggregation after the shuffle, so a hot key is combined inside each task
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import r2_mean, total


def agg_sum(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Sum per group; NULLs are ignored and an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name))


def agg_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per group, repeated rows and NULL measures included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def agg_avg_money(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Mean of the non-NULL amounts per group, exact and rounded to cents."""
    return df.groupBy(*keys).agg(
        r2_mean(total(column), F.count(column)).alias(name)
    )


def agg_max(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Largest non-NULL value per group."""
    return df.groupBy(*keys).agg(F.max(column).alias(name))


def agg_count_distinct(
    df: DataFrame, keys: Sequence[str], column: str, name: str, count_name: str
) -> DataFrame:
    """Exact distinct count of ``column`` per group beside the row count."""
    return df.groupBy(*keys).agg(
        F.count_distinct(column).alias(name), F.count(F.lit(1)).alias(count_name)
    )




def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; 0.0 when it is undefined.

    Fewer than two pairs or a zero variance give 0.0 instead of NULL, NaN
    or a division error.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    value = F.try_divide(F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys)))
    value = F.when(F.count(xs) >= 2, value)
    return F.coalesce(F.when(~F.isnan(value), value), F.lit(0.0))


def dedup_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per ``key`` value: the least by ``order``.

    ``order`` lists tie-break expressions compared in turn, NULLs first and
    text by code point. The kept ``columns`` (default: all but the key)
    follow in their own order as the final tie-break, so the kept row never
    depends on partitioning or input order. All NULL keys form one group.

    The minimum is a declarative aggregate, so each task combines its rows
    per key before the shuffle: a key on a third of all rows still sends
    one partial row per task.
    """
    rest = [c for c in (columns if columns is not None else df.columns) if c != key]
    ordering = [F.col(o) if isinstance(o, str) else o for o in order]
    if len(ordering) == 1:
        # Lines that repeat the same attributes collapse first in a hash
        # aggregate (combined inside each task), keeping their smallest
        # tie-break value, NULL first. The lexicographic minimum over the
        # collapsed rows is the minimum over all rows, so only the few
        # distinct attribute rows per key reach the sort-based step.
        collapsed = df.groupBy(key, *rest).agg(
            F.when(F.max(ordering[0].isNull()), F.lit(None)).otherwise(F.min(ordering[0])).alias("_o0")
        )
        ranked = F.struct(F.col("_o0"), *[F.col(c).alias(c) for c in rest])
        kept = collapsed.groupBy(key).agg(F.min(ranked).alias("_kept"))
    else:
        ranked = F.struct(
            *[o.alias(f"_o{i}") for i, o in enumerate(ordering)],
            *[F.col(c).alias(c) for c in rest],
        )
        kept = df.groupBy(key).agg(F.min(ranked).alias("_kept"))
    return kept.select(key, *[F.col(f"_kept.{c}").alias(c) for c in rest])

