"""Dates written as month/day/four-digit year, and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits of month and day, four of year, nothing else.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` text; anything that is not a real day is NULL.

    ``'02/03/2021'`` is valid; ``'2/30/2021'``, ``'2021-02-03'``, ``'2/3/21'``,
    year ``0000`` and trailing text are NULL.
    """
    # Year 0 does not exist in the calendar.
    valid = text.rlike(MDY_TEXT) & ~text.endswith("/0000")
    return F.when(valid, F.try_to_date(text, "M/d/yyyy"))


def date_key(day: Column) -> Column:
    """The ``yyyyMMdd`` integer of a date, NULL for a NULL date."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_parts(day: Column) -> dict[str, Column]:
    """Year, quarter, month and day of month of a date."""
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
    }


def calendar_day(key: str) -> Column:
    """The day of an integer date key written yyyyMMdd, NULL if there is no such day."""
    return F.when(F.length(F.col(key).cast("string")) == 8, F.try_to_date(F.col(key).cast("string"), "yyyyMMdd"))
