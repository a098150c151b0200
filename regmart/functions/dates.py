"""Date helpers for the star schema's integer date keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of the calendar dimension; earlier dates get the invalid key.
CALENDAR_START = dt.date(1900, 1, 1)
# Key of a missing date and of a date before the calendar start.
UNKNOWN_DATE_KEY = -1
INVALID_DATE_KEY = -2


def date_key(d: Column, start: dt.date = CALENDAR_START) -> Column:
    """``yyyymmdd`` as int; -1 for NULL, -2 before the calendar start."""
    return (
        F.when(d.isNull(), F.lit(UNKNOWN_DATE_KEY))
        .when(d < F.lit(start), F.lit(INVALID_DATE_KEY))
        .otherwise(F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d))
    )


def years_between(start: Column, as_of: Column) -> Column:
    """Age in years: days between the dates / 365.25, rounded to one decimal."""
    return F.round(F.datediff(as_of, start) / F.lit(365.25), 1)


def month_key(month: Column) -> Column:
    """``YYYY-MM`` text to the ``yyyymm01`` integer key of its first day."""
    return F.concat(F.regexp_replace(month, "-", ""), F.lit("01")).cast("int")
