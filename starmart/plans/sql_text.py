"""SQL text helpers for the DuckDB reference queries beside each plan.

Money in the reference SQL follows the same rule as the Spark plans, spelled
out independently: a double is read through its shortest text form into
``decimal(38, 18)``, sums are exact, and means are rounded half away from
zero with integer arithmetic on the scaled sum.
"""

from __future__ import annotations


def exact(expr: str) -> str:
    """SQL for a double read exactly through its shortest text form."""
    return f"cast(cast({expr} as varchar) as decimal(38, 18))"


def r2(expr: str) -> str:
    """SQL rounding a decimal half away from zero to cents, as a double."""
    return f"cast(round({expr}, 2) as double)"


def r2_mean(total: str, count: str) -> str:
    """``total`` is a decimal(38, 18) sum and ``count`` its number of values."""
    scaled = f"abs(cast(replace(cast(({total}) as varchar), '.', '') as hugeint))"
    unit = f"(cast(({count}) as hugeint) * 10000000000000000)"
    return (
        f"(case when ({count}) > 0 then "
        f"cast(sign({total}) * ((2 * {scaled} + {unit}) // (2 * {unit})) as double) / 100 end)"
    )


def integer_text(expr: str, sql_type: str) -> str:
    """Lenient integer parsing: sign, digits, a fraction cut toward zero."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    whole = (
        f"concat(regexp_extract({t}, '^([+-]?)', 1), "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0'))"
    )
    return (
        f"(case when regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"then try_cast({whole} as {sql_type}) end)"
    )


def double_text(expr: str) -> str:
    """SQL reading text as a double in decimal or exponent form."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(case when regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"then try_cast({t} as double) end)"
    )


def mdy_date(expr: str) -> str:
    """SQL parsing month/day/four-digit-year text into a date."""
    return (
        f"(case when regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"and not ends_with({expr}, '/0000') "
        f"then cast(try_strptime({expr}, '%m/%d/%Y') as date) end)"
    )


def date_key(expr: str) -> str:
    """SQL for the ``yyyyMMdd`` integer of a date."""
    return f"cast(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) as integer)"
