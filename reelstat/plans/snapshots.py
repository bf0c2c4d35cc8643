"""Loading the daily out-of-stock feed into per-day storage.

A *snapshot store* is one folder with these parts:

``records/process_date=YYYY-MM-DD/*.json``
    The day's current snapshot as JSON lines ``{"pos": n, "record": "<element>"}``,
    one line per array element in order, repeats kept. A day whose snapshot is an
    empty array holds one marker line ``{"pos": null, "record": null}`` so that
    rewriting it still empties it; readers drop markers.
``manifest/*.parquet``
    An append-only log of which answer each load stored for each day
    (``response_id``, ``fetched_at``, record count, load time). The latest entry
    per day describes the stored day; streaming loads use it to never replace a
    day with an older answer.
``quarantine/*.parquet``
    An append-only log of every failed answer with its day, status, reason and
    error. Readers de-duplicate on ``response_id``, so retried or repeated loads
    are harmless.
``capture/process_date=YYYY-MM-DD/*.parquet``
    For live fetches: every answer the feed gave, appended once per fetch, with
    the columns of the captured answers table. Loads read answers from here, so
    each answer is fetched exactly once and any load can be replayed.
``pending/process_date=.../*.parquet``
    For streaming loads: the newest good answer of each day past the current end
    date, kept so that a restart with a later end date can load it.
``later_failures/*.parquet``
    For streaming loads: failed answers of days past the current end date, moved to
    the quarantine once a later end date covers them.

Each day is written with dynamic partition overwrite: a load rewrites exactly the
days it has a good answer for and leaves every other day untouched; failed answers
never change stored days. Re-running a load gives the same store.

Scale: answers are classified in one pass that reads the bodies only to validate
them; the choice of each day's snapshot is made of hash aggregates over narrow,
fixed-width columns, so a day requested millions of times is combined before the
shuffle.
Only the chosen answers' bodies are read again and exploded, in the task that
reads them; the chosen set has one row per calendar day and is broadcast.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.dates import as_date, check_range, date_range
from reelstat.functions.feed_json import BAD_DAY, array_length, element_text, failure_reason, parse_records, product_id
from reelstat.session import cut_lineage
from reelstat.sources import feed
from reelstat.sources.feed_source import register as register_feed_source
from reelstat.sources.tables import read_part

LATEST = "latest"
EARLIEST = "earliest"

RECORDS_SCHEMA = "pos int, record string, process_date date"
MANIFEST_SCHEMA = (
    "process_date date, response_id bigint, fetched_at timestamp_ntz, records bigint, load_id bigint"
)
QUARANTINE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, status int, reason string, error string, process_date date"
)
PENDING_SCHEMA = "response_id bigint, fetched_at timestamp_ntz, body string, process_date date"
CAPTURE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, status int, body string, error string, process_date string"
)


@dataclass(frozen=True)
class SnapshotStore:
    """Locations of a snapshot store's parts below one root folder."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root.rstrip('/')}/records"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/manifest"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def pending(self) -> str:
        return f"{self.root.rstrip('/')}/pending"

    @property
    def later_failures(self) -> str:
        return f"{self.root.rstrip('/')}/later_failures"

    @property
    def capture(self) -> str:
        return f"{self.root.rstrip('/')}/capture"


# ---------------------------------------------------------------------------
# Classifying answers and choosing snapshots
# ---------------------------------------------------------------------------


def classify(responses: DataFrame) -> DataFrame:
    """Narrow per-answer facts: day, time, status, failure reason and record count.

    ``records`` is the array length for a good answer, NULL otherwise. The body is
    read to validate it but not carried on.
    """
    counted = responses.withColumn("records", F.when(F.col("status") == F.lit(200), array_length("body")))
    return counted.select(
        "response_id", "process_date", "fetched_at", "status", "error", failure_reason("status", "records").alias("reason"), "records"
    )


def _check_pick(pick: str) -> None:
    if pick not in (LATEST, EARLIEST):
        raise ValueError(f"pick must be {LATEST!r} or {EARLIEST!r}")


def choose_snapshots(classified: DataFrame, pick: str = LATEST) -> DataFrame:
    """One row per day with a good answer: the answer that is the day's snapshot.

    ``latest`` takes the last good answer (latest ``fetched_at``, then larger
    ``response_id``); ``earliest`` the first one, as the first daily run stored it.
    Columns: ``process_date, response_id, fetched_at, records``.
    """
    good = classified.where(F.col("reason").isNull())
    return choose_among(good.select("process_date", "response_id", "fetched_at", "records"), pick)


def choose_among(good: DataFrame, pick: str = LATEST) -> DataFrame:
    """The snapshot of each day among good answers ``(process_date, response_id, fetched_at, records)``.

    Answers are reduced per day and fetch time, then per day, with hash aggregates over
    fixed-width columns. An answer without a fetch time only counts where no other has one.
    """
    _check_pick(pick)
    best, best_by = (F.max, F.max_by) if pick == LATEST else (F.min, F.min_by)
    unknown = F.lit("0001-01-01" if pick == LATEST else "9999-12-31").cast("timestamp_ntz")
    at_a_time = (
        good.where(F.col("process_date").isNotNull())
        .groupBy("process_date", F.coalesce("fetched_at", unknown).alias("time"))
        .agg(best_by("records", "response_id").alias("records"), best("response_id").alias("response_id"))
    )
    return at_a_time.groupBy("process_date").agg(
        best_by("response_id", "time").alias("response_id"),
        F.nullif(best("time"), unknown).alias("fetched_at"),
        best_by("records", "time").cast("bigint").alias("records"),
    )


def snapshot_records(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen answers exploded to ``(process_date, pos, record)`` rows.

    An empty array yields one marker row with NULL ``pos`` and ``record``.
    ``chosen`` has at most one row per calendar day, so it is broadcast. The bodies are
    dealt out by day before they are exploded, so each day's records stay in one task; the
    partition count is fixed to the session's shuffle parallelism so that days are handled
    in parallel.
    """
    parallelism = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bodies = (
        responses.select("response_id", "body")
        .join(F.broadcast(chosen.select("response_id", "process_date")), "response_id")
        .repartition(parallelism, "process_date")
    )
    return bodies.select(
        "process_date", F.posexplode_outer(parse_records("body")).alias("pos", "record")
    ).select(
        "process_date", F.col("pos").cast("int").alias("pos"), element_text("pos", "record").alias("record")
    )


# ---------------------------------------------------------------------------
# Writing and reading the store
# ---------------------------------------------------------------------------


def _overwrite_days(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("process_date")


def write_records(records: DataFrame, store: SnapshotStore) -> None:
    """Replace the stored records of exactly the days present in ``records``.

    ``snapshot_records`` keeps a day in one task, which writes it as one file.
    """
    _overwrite_days(records.select("pos", "record", "process_date")).option("ignoreNullFields", "false").json(store.records)


def write_manifest(chosen: DataFrame, store: SnapshotStore) -> None:
    """Append which answer was stored for each day, stamped with this load's order."""
    load_id = time.time_ns()
    chosen.select(
        "process_date", "response_id", "fetched_at", "records", F.lit(load_id).alias("load_id")
    ).write.mode("append").parquet(store.manifest)


def failures(classified: DataFrame) -> DataFrame:
    """Failed answers, and good ones whose day can't be read, with their reason."""
    reason = F.coalesce("reason", F.when(F.col("process_date").isNull(), F.lit(BAD_DAY)))
    return (
        classified.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("response_id", "fetched_at", "status", "reason", "error", "process_date")
    )


def append_quarantine(classified: DataFrame, store: SnapshotStore) -> None:
    """Append every failed answer to the quarantine table."""
    failures(classified).write.mode("append").parquet(store.quarantine)


def _day_filter(df: DataFrame, date_from, date_to) -> DataFrame:
    if date_from is not None:
        df = df.where(F.col("process_date") >= F.lit(as_date(date_from)))
    if date_to is not None:
        df = df.where(F.col("process_date") <= F.lit(as_date(date_to)))
    return df


def read_records(
    spark: SparkSession, store: SnapshotStore, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """Stored records ``(process_date, pos, record)``; a day range prunes day folders."""
    df = read_part(spark, store.records, RECORDS_SCHEMA, "json")
    df = _day_filter(df, date_from, date_to)
    return df.where(F.col("pos").isNotNull()).select("process_date", "pos", "record")


def read_manifest(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The stored answer of each day: ``(process_date, response_id, fetched_at, records, load_id)``.

    ``load_id`` is the time at which it was stored, in nanoseconds since 1970.
    """
    log = read_part(spark, store.manifest, MANIFEST_SCHEMA)
    # Each load writes one entry per day, so the latest load id picks one entry.
    latest = log.groupBy(F.col("process_date").alias("latest_day")).agg(F.max("load_id").alias("latest_load"))
    current = log.join(
        F.broadcast(latest),
        (F.col("process_date") == F.col("latest_day")) & (F.col("load_id") == F.col("latest_load")),
    )
    return current.select("process_date", "response_id", "fetched_at", "records", "load_id").dropDuplicates(["process_date"])


def read_quarantine(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Failed answers ``(response_id, process_date, status, reason, error, fetched_at)``, each once."""
    df = read_part(spark, store.quarantine, QUARANTINE_SCHEMA)
    return df.dropDuplicates(["response_id"]).select(
        "response_id", "process_date", "status", "reason", "error", "fetched_at"
    )


def open_quarantine(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Failed answers of days that still have no stored snapshot."""
    loaded = read_manifest(spark, store).select("process_date")
    return read_quarantine(spark, store).join(loaded, "process_date", "left_anti")


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def load_responses(responses: DataFrame, store: SnapshotStore, pick: str = LATEST) -> None:
    """Store the snapshot of every day with a good answer among ``responses``.

    Failed answers go to the quarantine; days with no good answer are left as they
    are. ``responses`` has the typed answer columns (see ``sources.feed``).
    """
    _check_pick(pick)
    classified = classify(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_quarantine(classified, store)
        chosen = choose_snapshots(classified, pick)
        write_records(snapshot_records(responses, chosen), store)
        write_manifest(chosen, store)
    finally:
        classified.unpersist()


def backfill(
    capture: DataFrame,
    store: SnapshotStore,
    date_from: dt.date | str,
    date_to: dt.date | str,
    pick: str = LATEST,
) -> None:
    """Load every day from ``date_from`` to ``date_to`` inclusive.

    A reversed range raises ``ValueError`` and writes nothing.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    check_range(lo, hi)
    load_responses(feed.responses_for_days(capture, lo, hi), store, pick)


def load_day(capture: DataFrame, store: SnapshotStore, day: dt.date | str | None = None) -> dt.date:
    """Load a single day, by default today; the one-day case of ``backfill``."""
    target = as_date(day) if day is not None else dt.date.today()
    backfill(capture, store, target, target)
    return target


def load_all_days(capture: DataFrame, store: SnapshotStore, pick: str = LATEST) -> None:
    """Load every requested day present in the answers."""
    load_responses(feed.typed_responses(capture), store, pick)


def fetch_answers(spark: SparkSession, date_from: dt.date | str, date_to: dt.date | str, source_options: dict[str, str]) -> DataFrame:
    """Ask the live feed for every day of a range, once each time the result is read.

    Days are fetched by executors in parallel. Whatever goes wrong with a day becomes its row.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    check_range(lo, hi)
    register_feed_source(spark)
    days = {"date_from": lo.isoformat(), "date_to": hi.isoformat()}
    return spark.read.format("outofstock_feed").options(**source_options, **days).load()


def fetch_report(answers: DataFrame) -> DataFrame:
    """``(process_date, status, body, reason)``: what each requested day gave, and why it failed."""
    typed = feed.typed_responses(answers)
    return typed.select("process_date", "status", "body", failure_reason("status", array_length("body")).alias("reason"))


def fetch_and_backfill(
    spark: SparkSession,
    store: SnapshotStore,
    date_from: dt.date | str,
    date_to: dt.date | str,
    source_options: dict[str, str],
) -> None:
    """Ask the live feed for every day of a range, keep the answers, then load them.

    The answers are appended to the store's capture log in one pass over the
    source (one partition per day, fetched on executors); the backfill then reads
    the log, so a retried task or a second action never asks the feed again.
    """
    answers = fetch_answers(spark, date_from, date_to, source_options)
    answers.write.mode("append").partitionBy("process_date").parquet(store.capture)
    backfill(read_capture_log(spark, store, date_from, date_to), store, date_from, date_to)


def read_capture_log(
    spark: SparkSession, store: SnapshotStore, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """Answers kept by live fetches, with the captured table's columns.

    The log is partitioned by the requested day (always a padded ``YYYY-MM-DD``
    there), so a day range reads only that range's folders.
    """
    log = read_part(spark, store.capture, CAPTURE_SCHEMA)
    if date_from is not None:
        log = log.where(F.col("process_date") >= F.lit(as_date(date_from).isoformat()))
    if date_to is not None:
        log = log.where(F.col("process_date") <= F.lit(as_date(date_to).isoformat()))
    return log.select(*feed.RESPONSE_COLUMNS)


def replay_quarantined(capture: DataFrame, store: SnapshotStore, spark: SparkSession) -> DataFrame:
    """Reload every day that has a quarantined answer; returns the replayed days.

    Each replayed day gets its latest good snapshot; a day that still has no good
    answer stays as it was and its failures stay in the quarantine.
    """
    days = read_quarantine(spark, store).where(F.col("process_date").isNotNull()).select("process_date").distinct()
    days = cut_lineage(days)
    load_responses(feed.responses_for_day_set(capture, days), store, LATEST)
    return days


# ---------------------------------------------------------------------------
# Reports over the feed and the store
# ---------------------------------------------------------------------------


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """``(response_id, process_date, status, reason)`` of failed answers."""
    return quarantine.where(F.col("reason") != BAD_DAY).select("response_id", "process_date", "status", "reason")


def typed_records(records: DataFrame) -> DataFrame:
    """Stored records with their product id typed: ``(process_date, pos, product_id)``."""
    return records.select("process_date", "pos", product_id("record").alias("product_id"))


def out_of_stock_days_per_product(records: DataFrame) -> DataFrame:
    """``(product_id, days, records)``: days a product was out of stock and records naming it.

    Counted per (product, day) first, so a product present in a large share of all
    records is combined before the shuffle.
    """
    typed = records.select("process_date", product_id("record").alias("product_id")).where(
        F.col("product_id").isNotNull()
    )
    per_day = typed.groupBy("product_id", "process_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("records")
    )


def stock_out_periods(records: DataFrame, days: DataFrame) -> DataFrame:
    """``(product_id, first_day, last_day, days)``: each product's unbroken periods out of stock.

    ``days`` lists the days with a snapshot (``process_date``), also an empty one. Days without
    one neither end nor lengthen a period. Snapshot days are numbered, which one task can do
    however much data there is; the numbers then tell which of a product's days follow each
    other. A product has one row per day at most, so a very common one is no burden.
    """
    numbered = days.select("process_date").distinct()
    numbered = numbered.withColumn("number", F.row_number().over(Window.orderBy("process_date")))
    named = records.select("process_date", product_id("record").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()
    turn = F.row_number().over(Window.partitionBy("product_id").orderBy("number"))
    periods = named.join(F.broadcast(numbered), "process_date").withColumn("period", F.col("number") - turn)
    return periods.groupBy("product_id", "period").agg(
        F.min("process_date").alias("first_day"), F.max("process_date").alias("last_day"), F.count(F.lit(1)).alias("days")
    ).drop("period")


def field_profile(records: DataFrame) -> DataFrame:
    """``(field, type, records, first_day, last_day)``: the fields of stored records and the JSON types they hold.

    Fields are told apart exactly as spelled. Of a field repeated within a record the last
    value counts; records that aren't objects have none.
    """
    fields = F.from_json("record", "map<string,variant>", {"allowSingleQuotes": "false"})
    objects = records.where(F.col("record").startswith("{")).select("process_date", fields.alias("fields"))
    names = F.map_keys("fields")
    last = F.filter(F.map_entries("fields"), lambda entry, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), entry["key"]))
    held = objects.select("process_date", F.explode(last).alias("entry"))
    stored = F.regexp_extract(F.coalesce(F.schema_of_variant("entry.value"), F.lit("VOID")), "^[A-Z]+", 0)
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    kind = F.coalesce(*[F.when(stored == name, kind) for name, kind in kinds.items()], F.lit("number"))
    return (
        held.groupBy(F.col("entry.key").alias("field"), kind.alias("type"))
        .agg(F.count(F.lit(1)).alias("records"), F.min("process_date").alias("first_day"), F.max("process_date").alias("last_day"))
    )


def snapshot_history(responses: DataFrame) -> DataFrame:
    """Every good answer per day, with its record count and whether it is the day's snapshot.

    ``(process_date, response_id, fetched_at, records, current)``: audits reruns and
    late answers. The bodies are read once, to count their records; the snapshot of
    each day (one row per day) is then broadcast back onto those counts.
    """
    good = classify(responses).where(F.col("reason").isNull() & F.col("process_date").isNotNull())
    good = cut_lineage(good.select("process_date", "response_id", "fetched_at", "records"))
    chosen = choose_among(good, LATEST).select("process_date", F.col("response_id").alias("current_id"))
    return good.join(F.broadcast(chosen), "process_date").select(
        "process_date",
        "response_id",
        "fetched_at",
        F.col("records").cast("bigint").alias("records"),
        (F.col("response_id") == F.col("current_id")).alias("current"),
    )


def load_status(
    spark: SparkSession, responses: DataFrame, date_from: dt.date | str, date_to: dt.date | str
) -> DataFrame:
    """Per calendar day of a span: answers, failures, whether a good one came, records stored.

    ``records`` is the current (latest good) snapshot's length: 0 for an empty
    array, NULL when nothing succeeded. Days never requested appear with 0 answers.
    """
    classified = classify(responses.where(F.col("process_date").isNotNull()))
    # One pass: per day and fetch time, then per day. Failed answers have no record count.
    good_id = F.when(F.col("records").isNotNull(), F.col("response_id"))
    at_a_time = classified.groupBy("process_date", F.coalesce("fetched_at", F.lit("0001-01-01").cast("timestamp_ntz")).alias("time")).agg(
        F.count(F.lit(1)).alias("responses"), F.count("reason").alias("failed"), F.max_by("records", good_id).alias("records")
    )
    per_day = at_a_time.groupBy("process_date").agg(
        F.sum("responses").alias("responses"),
        F.sum("failed").alias("failed"),
        F.max_by("records", F.when(F.col("records").isNotNull(), F.col("time"))).cast("bigint").alias("records"),
    )
    days = date_range(spark, date_from, date_to).select(F.col("day").alias("process_date"))
    out = days.join(per_day, "process_date", "left")
    return out.select(
        "process_date",
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.col("records").isNotNull().alias("loaded"),
        "records",
    )
