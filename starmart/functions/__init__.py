"""Column functions: parsing, hashing, exact money arithmetic and defaults.

Each function takes and returns ``Column`` expressions built from Spark's
own functions, so they stay inside whole-stage code generation and behave
the same whether or not ANSI mode is on.
"""

from starmart.functions.dates import date_key, date_parts, parse_mdy_date
from starmart.functions.keys import surrogate_key, unambiguous_key
from starmart.functions.money import exact, null_default, r2, r2_mean, r2_total, total
from starmart.functions.numbers import parse_double_text, parse_integer_text, parse_number_text

__all__ = [
    "date_key",
    "date_parts",
    "exact",
    "null_default",
    "parse_double_text",
    "parse_integer_text",
    "parse_mdy_date",
    "parse_number_text",
    "r2",
    "r2_mean",
    "surrogate_key",
    "r2_total",
    "total",
    "unambiguous_key",
]
