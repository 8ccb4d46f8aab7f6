"""Exact money arithmetic.

Amounts arrive as doubles. To sum and average them without binary drift,
each double is read as its shortest decimal form and carried as
``decimal(38, 18)``. Amounts beyond its range, 1e20 or more, fall back to
double arithmetic for the row or group that holds them. Results are rounded half away from zero to cents and
returned as doubles. Rounding happens once, on the exact result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT = DecimalType(38, 18)


def exact(amount: Column | str) -> Column:
    """A double as the exact decimal of its shortest decimal form; NULL if it is too large for one."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.try_cast(EXACT)


def _total(exact_part: Column, rough_part: Column) -> Column:
    whole = F.count(exact_part) == F.count(rough_part)
    return F.struct(F.when(whole, F.try_sum(exact_part)).alias("exact"), F.sum(rough_part).alias("rough"))


def total(amount: Column | str) -> Column:
    """Aggregate: the sum of amounts as a struct of its ``exact`` decimal and its ``rough`` double.

    ``exact`` is NULL if an amount or the sum is too large for a decimal. The
    functions below then go on with ``rough``, so no amount is lost.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return _total(exact(col), col)


def merged_total(totals: str) -> Column:
    """Aggregate: the sum of several :func:`total` results."""
    return _total(F.col(f"{totals}.exact"), F.col(f"{totals}.rough"))


def weighted_total(amount: str, weight: str) -> Column:
    """Aggregate: the :func:`total` of amounts that stand for ``weight`` rows each."""
    # These operand types leave all 18 decimals to the product.
    product = F.col(amount).try_cast("decimal(27,18)") * F.col(weight).try_cast("decimal(10,0)")
    return _total(product, F.col(amount) * F.col(weight))


def total_value(value: Column | str) -> Column:
    """A :func:`total` as a double, not rounded to cents."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(col["exact"].cast("double"), col["rough"])


def r2(value: Column) -> Column:
    """Round an exact decimal half away from zero to cents, as a double."""
    return F.round(value, 2).cast("double")


def r2_amount(amount: Column | str) -> Column:
    """Round one amount to cents."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(r2(exact(col)), F.round(col, 2))


def r2_total(value: Column | str) -> Column:
    """Round a :func:`total` to cents."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(r2(col["exact"]), F.round(col["rough"], 2))


def r2_mean(value: Column, count: Column) -> Column:
    """Round a :func:`total` over ``count`` to cents; NULL when count is 0."""
    mean = r2(F.try_divide(value["exact"], count.cast("decimal(20,0)")))
    return F.coalesce(mean, F.round(F.try_divide(value["rough"], count), 2))


def mean_value(value: Column, count: Column) -> Column:
    """A :func:`total` over ``count`` as a double, not rounded; NULL when count is 0."""
    mean = F.try_divide(value["exact"], count.cast("decimal(20,0)")).cast("double")
    return F.coalesce(mean, F.try_divide(value["rough"], count))


def r2_difference(amount: Column | str, other: Column | str) -> Column:
    """Round the difference of two amounts to cents."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (amount, other))
    return F.coalesce(r2(exact(a) - exact(b)), F.round(a - b, 2))


def null_default(value: Column, default: float = 0.0) -> Column:
    """Replace NULL with a constant."""
    return F.coalesce(value, F.lit(default))
