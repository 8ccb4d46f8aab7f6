"""Lenient number parsing for text feeds.

Text is trimmed of surrounding white space. Integers accept an optional sign,
digits and an optional fraction that is cut toward zero, so ``'1.9'`` reads as
1 and ``'.5'`` as 0. Doubles accept decimal and exponent forms. Anything else,
and integers out of range, become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from number text: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
# Sign, digits and an optional fraction: '7', '-1.9', '.5', '5.'.
INTEGER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Decimal or exponent forms: '1.5', '-.5', '1e2', '2.5E-3'.
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_integer_text(text: Column, type_name: str = "int") -> Column:
    """Read text as an integer of ``type_name`` (``int`` or ``bigint``)."""
    t = _trimmed(text)
    # The part before the decimal point; '.5' and '-.5' have no whole digits
    # and truncate to zero.
    whole = F.substring_index(t, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast(type_name)).otherwise(whole.try_cast(type_name))
    return F.when(t.rlike(INTEGER_TEXT), value)


def parse_double_text(text: Column) -> Column:
    """Read text as a double in decimal or exponent form."""
    t = _trimmed(text)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def parse_number_text(text: Column, type_name: str) -> Column:
    """Read text as ``int``, ``bigint``/``long`` or ``double``."""
    if type_name in ("int", "integer"):
        return parse_integer_text(text, "int")
    if type_name in ("bigint", "long"):
        return parse_integer_text(text, "bigint")
    if type_name == "double":
        return parse_double_text(text)
    raise ValueError(f"unsupported number type: {type_name}")


def is_blank_text(text: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return text.isNull() | (_trimmed(text) == "")
