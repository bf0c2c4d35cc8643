"""One ``(spark, root)`` entry point per query, for schedulers and command lines.

``root`` is the folder holding the tables as ``<root>/<table>.parquet``. Reports and
single operators load the rental tables and return the lazy result. Feed jobs read
``stock_feed`` as the captured answers of the feed endpoint, load a snapshot store and
return what they read back from it. The store lies where ``stored_at`` says, by default in
a new folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import as_date
from reelstat.plans import basics, batch, feed_columns, film_totals, references, reports, snapshots, usage
from reelstat.plans import rental_facts as facts
from reelstat.session import fresh_work_dir
from reelstat.sources import feed, tables
from reelstat.sources.tables import RentalTables
from reelstat.streaming import incremental

Job = Callable[[SparkSession, str], DataFrame]


def _over_tables(plan: Callable[..., DataFrame], **settings: object) -> Job:
    """``plan`` as a job over the rental tables in a folder."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return plan(RentalTables(spark, root), **settings)

    job.__doc__ = plan.__doc__
    return job


def _over_answers(plan: Callable[..., DataFrame]) -> Job:
    """``plan`` as a job over the captured feed answers in a folder."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return plan(feed.read_capture(spark, root))

    job.__doc__ = plan.__doc__
    return job


# Reports -------------------------------------------------------------------

films_per_category = _over_tables(reports.films_per_category)
films_per_category_name = _over_tables(reports.films_per_category_name)
top_actors_by_rentals = _over_tables(reports.top_actors_by_rentals)
actor_rental_counts = _over_tables(reports.actor_rental_counts)
top_actors_by_rental_duration = _over_tables(reports.top_actors_by_rental_duration)
top_category_by_revenue = _over_tables(reports.top_category_by_revenue, nulls_first=True)
top_category_by_revenue_nulls_last = _over_tables(reports.top_category_by_revenue, nulls_first=False)
category_revenue_totals = _over_tables(reports.category_revenue_totals)
films_not_in_inventory = _over_tables(reports.films_not_in_inventory)
top_actors_in_category = _over_tables(reports.top_actors_in_category)
category_actor_film_counts = _over_tables(reports.category_actor_film_counts)
customer_activity_by_city = _over_tables(reports.customer_activity_by_city)
top_category_by_rental_hours = _over_tables(reports.top_category_by_rental_hours, nulls_first=True)
top_category_by_rental_hours_nulls_last = _over_tables(reports.top_category_by_rental_hours, nulls_first=False)
segment_category_rental_hours = _over_tables(reports.segment_category_rental_hours)
rental_hours_by_city = _over_tables(reports.rental_hours_by_city)
overdue_rentals_by_store = _over_tables(reports.overdue_rentals_by_store, as_of=dt.datetime(2021, 9, 1))
monthly_revenue_summary = _over_tables(reports.monthly_revenue_summary)
join_chain = _over_tables(reports.join_chain)
sold_out_hours_per_film = _over_tables(usage.sold_out_hours_per_film, as_of=dt.datetime(2021, 9, 1))
renter_retention = _over_tables(usage.renter_retention)
rental_hours_percentiles = _over_tables(usage.rental_hours_percentiles)
broken_references = _over_tables(references.broken_references)


def all_rental_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the nine rental reports over shared scans below ``out``; list what was written."""
    return batch.write_rental_reports(RentalTables(spark, root), out or fresh_work_dir(spark, "rental-reports"))


def rental_facts(spark: SparkSession, root: str, stored_at: str | None = None) -> DataFrame:
    """Build the wide rental table, store it by month and read it back."""
    path = stored_at or fresh_work_dir(spark, "rental-facts")
    facts.store(facts.build(RentalTables(spark, root)), path)
    return facts.read(spark, path)


def incremental_film_totals(
    spark: SparkSession, root: str, until: dt.datetime = dt.datetime(2021, 6, 1), stored_at: str | None = None
) -> DataFrame:
    """Each film's totals from what arrived before ``until``, and again after the rest was added."""
    t, store = RentalTables(spark, root), stored_at or fresh_work_dir(spark, "film-totals")
    early = [F.col(c) < F.lit(until).cast("timestamp_ntz") for c in ("last_update", "payment_date")]
    for batch, (rented, paid) in enumerate((early, [~e for e in early])):
        film_totals.add_batch(store, batch, t.rental.where(rented), t.payment.where(paid), t.inventory)
    before = film_totals.totals(t.film, store, 0).select("film_id", F.col("rentals").alias("rentals_before"), F.col("paid").alias("paid_before"))
    return before.join(film_totals.totals(t.film, store, 1), "film_id")


# Single operators ----------------------------------------------------------


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rental row and column, read with the declared schema."""
    return tables.table_scan(spark, root, "rental")


project_alias = _over_tables(basics.project_alias)
literal_column = _over_tables(basics.literal_column)
filter_equals = _over_tables(basics.filter_equals)
filter_prefix = _over_tables(basics.filter_prefix)
filter_like = _over_tables(basics.filter_like)
string_left = _over_tables(basics.string_left)
filter_is_null = _over_tables(basics.filter_is_null)
filter_not_null = _over_tables(basics.filter_not_null)
filter_at_most = _over_tables(basics.filter_at_most)
case_when = _over_tables(basics.case_when)
timestamp_subtract = _over_tables(basics.timestamp_subtract)
epoch_seconds = _over_tables(basics.epoch_seconds)
divide = _over_tables(basics.divide)
absolute = _over_tables(basics.absolute)
cast_numeric = _over_tables(basics.cast_numeric)
round_half_up = _over_tables(basics.round_half_up)
rental_hours = _over_tables(basics.rental_hours)
format_date = _over_tables(basics.format_date)
left_join = _over_tables(basics.left_join)
inner_join = _over_tables(basics.inner_join)
anti_join = _over_tables(basics.anti_join_renters)
semi_join = _over_tables(basics.semi_join_films)
aggregate_then_join = _over_tables(basics.aggregate_then_join)
group_count = _over_tables(basics.group_count)
group_sum = _over_tables(basics.group_sum)
distinct_rows = _over_tables(basics.distinct_rows)
derived_table = _over_tables(basics.derived_table)
window_count = _over_tables(basics.window_count)
window_sum = _over_tables(basics.window_sum)
window_conditional_sum = _over_tables(basics.window_conditional_sum)
window_dense_rank = _over_tables(basics.window_dense_rank)
sort_by_column = _over_tables(basics.sort_by_column)
sort_by_expression = _over_tables(basics.sort_by_expression)
top_k = _over_tables(basics.top_k)
top_ranks = _over_tables(basics.top_ranks)
union_all = _over_tables(basics.union_all)
renters_sharing_address = _over_tables(basics.renters_sharing_address)


# Feed snapshots -------------------------------------------------------------
#
# Defaults are the feed loader's usual parameters: the backfill covers
# 2021-01-01 to 2021-04-18, the daily schedule 2021-07-19 to 2021-08-23, and the
# feed's answers span 2021-01-01 to 2021-08-31.

BACKFILL_FROM, BACKFILL_TO = "2021-01-01", "2021-04-18"
FEED_SPAN_FROM, FEED_SPAN_TO = "2021-01-01", "2021-08-31"


def _store(spark: SparkSession, purpose: str, stored_at: str | None = None) -> snapshots.SnapshotStore:
    return snapshots.SnapshotStore(stored_at or fresh_work_dir(spark, purpose))


def _full_store(spark: SparkSession, root: str, purpose: str) -> snapshots.SnapshotStore:
    """A new store with every day's current snapshot."""
    store = _store(spark, purpose)
    snapshots.load_all_days(feed.read_capture(spark, root), store)
    return store


def snapshot_source(spark: SparkSession, root: str) -> DataFrame:
    """Typed answers for every day of the backfill range, one row per request."""
    return feed.responses_for_days(feed.read_capture(spark, root), BACKFILL_FROM, BACKFILL_TO)


def snapshot_backfill(spark: SparkSession, root: str, stored_at: str | None = None) -> DataFrame:
    """Backfill the range and read the stored records back."""
    store = _store(spark, "snapshot-backfill", stored_at)
    snapshots.backfill(feed.read_capture(spark, root), store, BACKFILL_FROM, BACKFILL_TO)
    return snapshots.read_records(spark, store, BACKFILL_FROM, BACKFILL_TO)


def snapshot_one_day(spark: SparkSession, root: str, day: str = "2021-06-15", stored_at: str | None = None) -> DataFrame:
    """Load one day and read that day back."""
    store = _store(spark, "snapshot-one-day", stored_at)
    loaded = snapshots.load_day(feed.read_capture(spark, root), store, day)
    return snapshots.read_records(spark, store, loaded, loaded)


def partitioned_json_sink(spark: SparkSession, root: str, stored_at: str | None = None) -> DataFrame:
    """Store every day's current snapshot as JSON lines per day folder and read it back."""
    store = _store(spark, "snapshot-sink", stored_at)
    snapshots.load_all_days(feed.read_capture(spark, root), store)
    return snapshots.read_records(spark, store)


def quarantine_failed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Load every day and list the failed answers from the quarantine table."""
    store = _full_store(spark, root, "snapshot-quarantine")
    return snapshots.quarantine_report(snapshots.read_quarantine(spark, store))


def overwrite_dates(
    spark: SparkSession, root: str, rerun_from: str = "2021-03-01", rerun_to: str = "2021-03-31"
) -> DataFrame:
    """Store every day's first good answer, rerun a month with the latest ones, read all back.

    Only the rerun days change; an empty latest answer empties its day.
    """
    capture = feed.read_capture(spark, root)
    store = _store(spark, "snapshot-overwrite")
    snapshots.load_all_days(capture, store, pick=snapshots.EARLIEST)
    snapshots.backfill(capture, store, rerun_from, rerun_to, pick=snapshots.LATEST)
    return snapshots.read_records(spark, store)


def snapshot_readback(
    spark: SparkSession, root: str, date_from: str = "2021-02-01", date_to: str = "2021-02-28", stored_at: str | None = None
) -> DataFrame:
    """One month's stored records with the product id typed, read from that month's folders only.

    Reads the store at ``stored_at``; without it, stores every day first.
    """
    store = snapshots.SnapshotStore(stored_at) if stored_at else _full_store(spark, root, "snapshot-readback")
    return snapshots.typed_records(snapshots.read_records(spark, store, date_from, date_to))


def snapshot_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the feed span: answers, failures, loaded flag and stored record count."""
    responses = feed.typed_responses(feed.read_capture(spark, root))
    return snapshots.load_status(spark, responses, FEED_SPAN_FROM, FEED_SPAN_TO)


def snapshot_history_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Every good answer of every day with its record count and whether it is the stored snapshot."""
    return snapshots.snapshot_history(feed.typed_responses(feed.read_capture(spark, root)))


def out_of_stock_days_per_product(spark: SparkSession, root: str, stored_at: str | None = None) -> DataFrame:
    """Days and records per product over the stored snapshots.

    Reads the store at ``stored_at``; without it, stores every day first.
    """
    store = snapshots.SnapshotStore(stored_at) if stored_at else _full_store(spark, root, "snapshot-products")
    return snapshots.out_of_stock_days_per_product(snapshots.read_records(spark, store))


def stock_out_periods(spark: SparkSession, root: str, stored_at: str | None = None) -> DataFrame:
    """Each product's unbroken periods out of stock over the stored snapshots.

    Reads the store at ``stored_at``; without it, stores every day first.
    """
    store = snapshots.SnapshotStore(stored_at) if stored_at else _full_store(spark, root, "snapshot-periods")
    return snapshots.stock_out_periods(snapshots.read_records(spark, store), snapshots.read_manifest(spark, store))


def feed_field_profile(spark: SparkSession, root: str, stored_at: str | None = None) -> DataFrame:
    """Fields and value types of the stored snapshots' records.

    Reads the store at ``stored_at``; without it, stores every day first.
    """
    store = snapshots.SnapshotStore(stored_at) if stored_at else _full_store(spark, root, "snapshot-fields")
    return snapshots.field_profile(snapshots.read_records(spark, store))


def extend_daily_load(
    spark: SparkSession, root: str, date_from: str = "2021-07-19", ends: tuple[str, ...] = ("2021-08-10", "2021-08-23"), stored_at: str | None = None
) -> DataFrame:
    """Run the streaming load once for each end date; per day, the run that stored it and its failures.

    A later run resumes from the checkpoint, so it loads days that had been received before
    without a new answer.
    """
    work = stored_at or fresh_work_dir(spark, "extended-load")
    store, starts = snapshots.SnapshotStore(f"{work}/store"), []
    for end in ends:
        starts.append(time.time_ns())
        # A table of a single file can only be streamed by a pattern.
        answers = feed.read_capture_stream(spark, tables.table_path(root, "stock_feed") + "*")
        incremental.start_incremental_load(answers, store, date_from, end, f"{work}/checkpoint").awaitTermination()
    history = incremental.load_history(spark, store, date_from, FEED_SPAN_TO)
    # The run that stored a day is the last one that began before it was stored.
    run = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("load_id")))
    return history.select("process_date", F.when(F.col("load_id").isNotNull(), run).alias("run"), "records", "failed")


def replay_quarantined_days(spark: SparkSession, root: str) -> DataFrame:
    """Store first answers, then reload every quarantined day; return the replayed days' records."""
    capture = feed.read_capture(spark, root)
    store = _store(spark, "snapshot-replay")
    snapshots.load_all_days(capture, store, pick=snapshots.EARLIEST)
    days = snapshots.replay_quarantined(capture, store, spark)
    return snapshots.read_records(spark, store).join(F.broadcast(days), "process_date", "left_semi")


# Feed answers, one expression at a time --------------------------------------

DEFAULT_TODAY = "2021-08-23"

parse_date = _over_answers(feed_columns.parse_date)
add_days = _over_answers(feed_columns.add_days)
concat_strings = _over_answers(feed_columns.snapshot_file_keys)
json_array_rows = _over_answers(feed_columns.array_rows)
json_field = _over_answers(feed_columns.product_ids)
json_encode = _over_answers(feed_columns.encode_metadata)


def default_date(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    """``(response_id, day)``: the requested day, or ``today`` when it is missing or blank."""
    return feed_columns.default_date(feed.read_capture(spark, root), as_date(today))
