"""Date and age expressions shared by the covariate jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.4375


def as_date(value) -> Column:
    """A literal date from a ``date`` or an ISO ``YYYY-MM-DD`` string, or a column unchanged."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def years_rounded(days: Column, digits: int, half_even: bool = False) -> Column:
    """Days as years of 365.25 days, rounded to ``digits`` places."""
    years = days.cast("double") / F.lit(DAYS_PER_YEAR)
    return F.bround(years, digits) if half_even else F.round(years, digits)


def year_month_text(d: Column) -> Column:
    """``YYYY-M`` with the month unpadded, as the index-month covariate is written."""
    return F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"))


def index_calendar_parts(d: Column) -> list[Column]:
    """Year, month and unpadded 'YYYY-M' of an index date, as the demographic covariates name them."""
    return [F.year(d).alias("year_of_hei"), F.month(d).alias("month_of_hei"),
            year_month_text(d).alias("year_month_of_hei")]
