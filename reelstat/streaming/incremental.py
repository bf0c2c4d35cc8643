"""Incremental daily load of the out-of-stock feed with Structured Streaming.

Answers stream in (from a landing folder, a message bus or the live feed); each
micro-batch runs the same per-day load as the batch backfill, restricted to the
days from ``start`` to ``end``:

* failed answers are appended to the quarantine;
* each day's newest good answer in the batch replaces the stored day only when it
  is newer than the answer the store's manifest records for that day, so answers
  that arrive out of order, replays of a batch after a failure and restarts never
  load a day twice or move it backwards;
* good answers for days after ``end`` are kept in the store's ``pending`` part
  (the newest per day), so a restart with a later end date loads those days
  without asking the feed again.

Progress lives in the streaming checkpoint: a restart processes only answers that
arrived since the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.functions.dates import as_date, check_range, date_range
from reelstat.functions.feed_json import array_length
from reelstat.plans import snapshots
from reelstat.plans.snapshots import SnapshotStore
from reelstat.session import cut_lineage
from reelstat.sources.feed import typed_responses
from reelstat.sources.tables import read_part


def _read_pending(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    return read_part(spark, store.pending, snapshots.PENDING_SCHEMA)


def _newer_than(chosen: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``chosen`` whose (fetched_at, response_id) beats the stored version of the day."""
    current = stored.select(
        "process_date", F.struct("fetched_at", "response_id").alias("stored_version")
    )
    version = F.struct("fetched_at", "response_id")
    return (
        chosen.join(current, "process_date", "left")
        .where(F.col("stored_version").isNull() | (version > F.col("stored_version")))
        .drop("stored_version")
    )


def _load_days_in_range(
    spark: SparkSession, in_range: DataFrame, store: SnapshotStore, start: dt.date, end: dt.date
) -> None:
    """Quarantine failures and store each day's newest good answer, if newer than the stored one."""
    classified = snapshots.classify(in_range).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshots.append_quarantine(classified, store)
        pending = _read_pending(spark, store).where(F.col("process_date").between(F.lit(start), F.lit(end)))
        good = classified.where(F.col("reason").isNull()).select("process_date", "response_id", "fetched_at", "records")
        parked_good = pending.select(
            "process_date", "response_id", "fetched_at", array_length("body").cast("bigint").alias("records")
        )
        chosen = snapshots.choose_among(good.unionByName(parked_good))
        # Materialised before the manifest it was compared with is appended to.
        fresh = cut_lineage(_newer_than(chosen, snapshots.read_manifest(spark, store)))
        if fresh.isEmpty():
            return
        bodies = in_range.select("response_id", "body").unionByName(pending.select("response_id", "body"))
        snapshots.write_records(snapshots.snapshot_records(bodies, fresh), store)
        snapshots.write_manifest(fresh, store)
    finally:
        classified.unpersist()


def _park_later_days(spark: SparkSession, later: DataFrame, store: SnapshotStore) -> None:
    """Keep the failures and each day's newest good answer after the end date for a later run."""
    classified = snapshots.classify(later)
    snapshots.failures(classified).write.mode("append").parquet(store.later_failures)
    chosen = snapshots.choose_snapshots(classified)
    fresh = _newer_than(chosen, _read_pending(spark, store))
    # Materialised before the pending days it was compared with are rewritten.
    parked = cut_lineage(
        later.select("response_id", "body").join(
            F.broadcast(fresh.select("response_id", "process_date", "fetched_at")), "response_id"
        )
    )
    if parked.isEmpty():
        return
    parked.select("response_id", "fetched_at", "body", "process_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("process_date").parquet(store.pending)


def load_batch(batch: DataFrame, store: SnapshotStore, start: dt.date, end: dt.date) -> None:
    """Apply one batch of answers to the store (the body of each micro-batch).

    Answers for days before ``start`` are ignored; days after ``end`` are parked.
    """
    spark = batch.sparkSession
    typed = typed_responses(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Answers whose day can't be read go along to be quarantined.
        day = F.col("process_date")
        in_range = typed.where(day.isNull() | day.between(F.lit(start), F.lit(end)))
        _load_days_in_range(spark, in_range, store, start, end)
        _park_later_days(spark, typed.where(F.col("process_date") > F.lit(end)), store)
    finally:
        typed.unpersist()


def load_parked_days(spark: SparkSession, store: SnapshotStore, start: dt.date, end: dt.date) -> None:
    """Load what earlier runs kept for days that the range now covers.

    Repeating it changes nothing: stored days only give way to newer answers, and readers
    of the quarantine take each answer once.
    """
    failed = read_part(spark, store.later_failures, snapshots.QUARANTINE_SCHEMA)
    failed = failed.where(F.col("process_date").between(F.lit(start), F.lit(end)))
    failed.write.mode("append").parquet(store.quarantine)
    load_batch(spark.createDataFrame([], snapshots.CAPTURE_SCHEMA), store, start, end)


def start_incremental_load(
    answers: DataFrame,
    store: SnapshotStore,
    start: dt.date | str,
    end: dt.date | str,
    checkpoint_location: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the streaming load of ``answers`` (feed capture columns) into ``store``.

    Days that earlier runs kept for a later end date load first, whether or not new answers
    have arrived. With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running on the default trigger. A reversed
    ``start``/``end`` raises ``ValueError`` before the query starts.
    """
    lo, hi = as_date(start), as_date(end)
    check_range(lo, hi)
    load_parked_days(answers.sparkSession, store, lo, hi)
    writer = answers.writeStream.foreachBatch(lambda df, _batch_id: load_batch(df, store, lo, hi)).option(
        "checkpointLocation", checkpoint_location
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_history(spark: SparkSession, store: SnapshotStore, date_from: dt.date | str, date_to: dt.date | str) -> DataFrame:
    """``(process_date, load_id, records, failed)``: when each day was stored, and its failures on record.

    ``load_id`` and ``records`` are NULL for days not stored. Failures of days that the load's
    range doesn't cover yet are included.
    """
    failures = [read_part(spark, part, snapshots.QUARANTINE_SCHEMA) for part in (store.quarantine, store.later_failures)]
    failed = failures[0].union(failures[1]).select("response_id", "process_date").distinct()
    failed = failed.groupBy("process_date").agg(F.count(F.lit(1)).alias("failed"))
    stored = snapshots.read_manifest(spark, store).select("process_date", "load_id", "records")
    days = date_range(spark, date_from, date_to).withColumnRenamed("day", "process_date")
    history = days.join(stored, "process_date", "left").join(failed, "process_date", "left")
    return history.select("process_date", "load_id", "records", F.coalesce("failed", F.lit(0)).alias("failed"))
