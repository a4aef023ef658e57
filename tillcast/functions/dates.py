"""Calendar arithmetic on business dates."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def year_earlier(date_col: Column | str) -> Column:
    """Return the same date one year earlier; 29 February maps to 28 February."""
    return F.add_months(date_col, -12)


def date_literal(value: date | None) -> Column:
    """Create a date literal. None (from an empty table) becomes null, which satisfies no comparison."""
    return F.lit(value).cast("date")


def period_start(end_date: date | None, num_days: int) -> date | None:
    """Return the start date of a period of ``num_days`` days ending on ``end_date``, inclusive."""
    if num_days < 1:
        raise ValueError(f"A period needs at least one day, got {num_days}")
    return None if end_date is None else end_date - timedelta(days=num_days - 1)
