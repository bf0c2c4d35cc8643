"""Single-expression queries over the feed's answers: dates, keys and JSON.

These are the per-answer steps of the loader shown on their own: parsing the
requested day, the next day as an exclusive range end, the default of today, the
snapshot file key, exploding good bodies into records, typing the product id and
serialising an answer's metadata.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions import dates, feed_json


def parse_date(capture: DataFrame) -> DataFrame:
    """``(response_id, process_date, day)``: the requested day parsed, padded or not."""
    return capture.select("response_id", "process_date", dates.parse_day("process_date").alias("day"))


def add_days(capture: DataFrame, n: int = 1) -> DataFrame:
    """``(response_id, day, next_day)``: the requested day and the day ``n`` later."""
    day = dates.parse_day("process_date")
    return capture.select("response_id", day.alias("day"), dates.add_days(day, n).alias("next_day"))


def default_date(capture: DataFrame, today: dt.date | None = None) -> DataFrame:
    """``(response_id, day)``: the requested day, or ``today`` when it is missing or blank."""
    return capture.select("response_id", dates.default_day("process_date", today).alias("day"))


def snapshot_file_keys(capture: DataFrame) -> DataFrame:
    """``(day, file_key)``: one row per requested day with its ``YYYY-MM-DD/YYYY-MM-DD.json`` key."""
    days = capture.select(dates.parse_day("process_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    return days.select("day", dates.snapshot_file_key("day").alias("file_key"))


def array_rows(capture: DataFrame) -> DataFrame:
    """``(response_id, pos, record)``: every element of every good answer, in order."""
    good = capture.where(feed_json.failure_reason("status", feed_json.array_length("body")).isNull())
    return good.select(
        "response_id", F.posexplode(feed_json.parse_records("body")).alias("pos", "record")
    ).select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        feed_json.element_text("pos", "record").alias("record"),
    )


def product_ids(capture: DataFrame) -> DataFrame:
    """``(response_id, pos, product_id)``: the typed product id of every good answer's elements."""
    return array_rows(capture).select("response_id", "pos", feed_json.product_id("record").alias("product_id"))


def encode_metadata(capture: DataFrame) -> DataFrame:
    """``(response_id, doc)``: id, padded day, status and error as a JSON object with explicit nulls."""
    day = dates.format_day(dates.parse_day("process_date"))
    return capture.select(
        "response_id",
        feed_json.encode_json(
            F.col("response_id"), day.alias("process_date"), F.col("status"), F.col("error")
        ).alias("doc"),
    )
