"""Calendar dates from mixed-format timestamp text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: A leading ``yyyy-m-d`` (one or two digit month and day) not followed by another digit.
LEADING_DATE = r"^(\d{4}-\d{1,2}-\d{1,2})(?!\d)"


def parse_date(text: Column | str) -> Column:
    """The calendar date as written at the start of ``text``.

    The time and the offset are ignored, so ``2017-11-30T23:30:00-05:00`` is
    30 November. Null, empty or malformed text and impossible dates
    (``2017-11-31``) give null rather than an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract(c, LEADING_DATE, 1)
    return F.when(found != "", found.try_cast("date"))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and day of month (1-31) of a date column."""
    d = F.col(date) if isinstance(date, str) else date
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
