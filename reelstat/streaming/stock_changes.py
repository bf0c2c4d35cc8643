"""Which products went out of stock or came back, reported while the feed is loaded.

After each micro-batch of answers has been stored, every day it touched is compared with the
snapshot before it, and so is the next snapshot after that day. A late or repeated answer thus
corrects the changes reported for its own day and the following one. Each day's changes lie in
a folder of their own, which is rewritten as a whole, so a repeated batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.plans import snapshots
from reelstat.plans.snapshots import SnapshotStore
from reelstat.sources.feed import typed_responses
from reelstat.sources.tables import read_part
from reelstat.streaming.incremental import load_batch

OUT, BACK = "out", "back"
#: Every day that the feed can be asked for.
ALL_DAYS = dt.date(1000, 1, 1), dt.date.max
CHANGES_SCHEMA = "product_id bigint, change string, process_date date"


def changes_on(records: DataFrame, days: DataFrame) -> DataFrame:
    """``(process_date, product_id, change)`` for each of ``days`` against the snapshot before it.

    ``days`` has one row per day to compare: ``process_date`` and ``previous``, NULL for the
    first snapshot. A product is ``out`` if only the day's snapshot names it, ``back`` if only
    the one before does. A day without changes keeps one row whose other columns are NULL.
    """
    named = snapshots.typed_records(records).where("product_id is not null").select(F.col("process_date").alias("named_on"), "product_id").distinct()
    own = days.select("process_date", F.col("process_date").alias("named_on"), F.lit(1).alias("side"))
    sides = own.union(days.select("process_date", "previous", F.lit(-1)))
    compared = named.join(F.broadcast(sides), "named_on").groupBy("process_date", "product_id").agg(F.sum("side").alias("side"))
    changed = compared.where("side != 0").select("process_date", "product_id", F.when(F.col("side") > 0, OUT).otherwise(BACK).alias("change"))
    return changed.union(days.select("process_date", F.lit(None).cast("bigint"), F.lit(None).cast("string")))


def report_batch(batch: DataFrame, store: SnapshotStore, changes: str) -> None:
    """Store one batch of answers and bring the changes of the days it touches up to date."""
    spark = batch.sparkSession
    load_batch(batch, store, *ALL_DAYS)
    in_order = Window.orderBy("process_date")  # one row per day, however much data there is
    stored = snapshots.read_manifest(spark, store).select("process_date").withColumn("previous", F.lag("process_date").over(in_order))
    touched = typed_responses(batch).select(F.col("process_date").alias("day")).where("day is not null").distinct()
    days = stored.join(F.broadcast(touched), F.col("day").isin(F.col("process_date"), F.col("previous"))).select("process_date", "previous").distinct().collect()
    if not days:
        return
    # Only the folders of the days compared are read.
    needed = sorted({day for row in days for day in row if day})
    records = snapshots.read_records(spark, store).where(F.col("process_date").isin(needed))
    found = changes_on(records, spark.createDataFrame(days, "process_date date, previous date"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("process_date").parquet(changes)


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The changes reported so far: ``(process_date, product_id, change)``."""
    return read_part(spark, changes, CHANGES_SCHEMA).where("product_id is not null").select("process_date", "product_id", "change")


def start_change_reports(answers: DataFrame, store: SnapshotStore, changes: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start loading ``answers`` (feed capture columns) into ``store``, reporting below ``changes``.

    With ``available_now`` the query stops after all that has arrived; a restart from the
    checkpoint reads only later answers.
    """
    writer = answers.writeStream.foreachBatch(lambda batch, _: report_batch(batch, store, changes)).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
