"""Column-level table operators: header cleanup, typing, renames, derived columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mdy_date
from starmart.functions.numbers import parse_number_text

_BYTE_ORDER_MARK = "﻿"


def canonical_name(name: str) -> str:
    """Trim white space and a byte-order mark, then lower-case."""
    return name.replace(_BYTE_ORDER_MARK, "").strip().lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name; values are untouched."""
    return df.toDF(*[canonical_name(name) for name in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type text columns leniently, in place; malformed values become NULL."""
    return df.withColumns({name: parse_number_text(F.col(name), t) for name, t in types.items()})


def parse_date_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Parse ``M/d/yyyy`` text columns in place; invalid dates become NULL."""
    return df.withColumns({name: parse_mdy_date(F.col(name)) for name in columns})


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select only the given columns, named ``new`` from ``old`` (or an expression)."""
    return df.select(
        *[(F.col(old) if isinstance(old, str) else old).alias(new) for new, old in mapping.items()]
    )


def derive_columns(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(dict(expressions))
