"""The out-of-stock feed's answers as typed rows.

A feed answer is one request for one day: the day as requested, when the answer
came, the HTTP status, the raw body and, when no answer came, why. The captured
answers table (``stock_feed``) stands in for the live endpoint: asking the feed for
a day yields every stored answer for that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import as_date, check_range, day_spellings, parse_day
from reelstat.sources.tables import read_table, schema_of

# Shorter ranges are also filtered as text, which the file scan can use to skip bodies.
MAX_LISTED_DAYS = 100
# Typed answers: the requested day parsed to a date.
RESPONSE_COLUMNS = ("response_id", "process_date", "fetched_at", "status", "body", "error")


def read_capture(spark: SparkSession, root: str) -> DataFrame:
    """The captured answers table with its declared schema."""
    return read_table(spark, root, "stock_feed")


def typed_responses(capture: DataFrame) -> DataFrame:
    """Answers with ``process_date`` parsed to a ``date`` (NULL when it is not a valid date)."""
    return capture.select(
        "response_id",
        parse_day("process_date").alias("process_date"),
        "fetched_at",
        "status",
        "body",
        "error",
    )


def responses_for_days(capture: DataFrame, date_from: dt.date | str, date_to: dt.date | str) -> DataFrame:
    """Every answer whose requested day lies in ``[date_from, date_to]``, unchanged.

    A reversed range raises ``ValueError`` before anything runs.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    check_range(lo, hi)
    if (hi - lo).days < MAX_LISTED_DAYS:
        days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        capture = capture.where(F.col("process_date").isin([s for day in days for s in day_spellings(day)]))
    typed = typed_responses(capture)
    return typed.where(F.col("process_date").between(F.lit(lo), F.lit(hi)))


def responses_for_day_set(capture: DataFrame, days: DataFrame) -> DataFrame:
    """Every answer for the days listed in ``days`` (one ``process_date`` column).

    ``days`` holds at most one row per calendar day, so it is broadcast.
    """
    typed = typed_responses(capture)
    return typed.join(F.broadcast(days.select("process_date").distinct()), "process_date", "left_semi")


def read_capture_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers arriving as Parquet files in a landing folder, as a streaming DataFrame.

    Files are picked up in arrival order; the stream's checkpoint records which
    files were processed, so a restart reads only new ones.
    """
    reader = spark.readStream.schema(schema_of("stock_feed"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)
