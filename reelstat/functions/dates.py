"""Calendar-day helpers for the feed: parsing, shifting, formatting and ranges.

Requested dates arrive as ``YYYY-MM-DD`` text, sometimes without zero padding
(``2021-3-7``). Both spellings parse to the same ``date``; text that is not a valid
calendar date parses to NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Year-month-day with one or two digit month and day.
DAY_PATTERN = "y-M-d"
ISO_DAY_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or its unpadded form to a ``date``; invalid text gives NULL."""
    c = _col(text)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, DAY_PATTERN))


def day_spellings(day: dt.date) -> list[str]:
    """Every text that ``parse_day`` reads as ``day``."""
    return sorted({f"{day.year:04d}-{m}-{d}" for m in (day.month, f"{day.month:02d}") for d in (day.day, f"{day.day:02d}")})


def add_days(day: Column | str, n: int = 1) -> Column:
    """Shift a date by ``n`` calendar days; months and years roll over."""
    return F.date_add(_col(day), n)


def format_day(value: Column | str) -> Column:
    """A date or timestamp as a zero-padded ``YYYY-MM-DD`` string, time of day dropped."""
    return F.date_format(_col(value), ISO_DAY_FORMAT)


def default_day(text: Column | str, today: Column | dt.date | None = None) -> Column:
    """Parse a requested date, falling back to ``today`` when it is NULL, empty or blank.

    ``today`` defaults to the session's current date.
    """
    if today is None:
        fallback = F.current_date()
    elif isinstance(today, Column):
        fallback = today
    else:
        fallback = F.lit(today)
    raw = _col(text)
    missing = raw.isNull() | (F.trim(raw) == F.lit(""))
    return F.when(missing, fallback).otherwise(parse_day(raw))


def snapshot_file_key(day: Column | str) -> Column:
    """Storage key of a day's snapshot file: ``YYYY-MM-DD/YYYY-MM-DD.json``."""
    iso = format_day(day)
    return F.concat_ws("/", iso, F.concat(iso, F.lit(".json")))


def check_range(date_from: dt.date, date_to: dt.date) -> None:
    """Refuse a reversed range before any work is planned."""
    if date_to < date_from:
        raise ValueError(f"date_to {date_to} is before date_from {date_from}")


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO string (padded or not) as a job parameter."""
    if isinstance(value, dt.date):
        return value
    year, month, day = (int(part) for part in value.strip().split("-"))
    return dt.date(year, month, day)


def date_range(spark: SparkSession, date_from: dt.date | str, date_to: dt.date | str) -> DataFrame:
    """One row per day from ``date_from`` to ``date_to``, both included, column ``day``.

    A reversed range raises ``ValueError``; Spark's ``sequence`` would otherwise count
    backwards.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    check_range(lo, hi)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("day")
    )


def days_between(lo: Column, hi: Column) -> Column:
    """Array of every date from ``lo`` to ``hi`` inclusive, for ranges computed from data."""
    return F.sequence(lo, hi, F.expr("interval 1 day"))
