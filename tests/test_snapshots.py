"""The feed loader on made-up answers: storage layout, overwrites, quarantine and reports.

All answers below are invented for the test; none comes from a real feed.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from reelstat.functions.dates import date_range
from reelstat.plans import feed_columns, snapshots
from reelstat.plans.snapshots import SnapshotStore
from reelstat.sources.feed import responses_for_days
from reelstat.sources.tables import schema_of

def answers(spark, rows):
    """rows: (response_id, process_date, fetched_at as 'YYYY-MM-DD HH', status, body, error)."""
    typed = [(r[0], r[1], dt.datetime.strptime(r[2], "%Y-%m-%d %H"), r[3], r[4], r[5]) for r in rows]
    return spark.createDataFrame(typed, schema_of("stock_feed"))


def stored(spark, store, lo=None, hi=None):
    rows = snapshots.read_records(spark, store, lo, hi).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.process_date, r.pos)):
        out.setdefault(r.process_date.isoformat(), []).append(json.loads(r.record))
    return out


D1, D2, D3 = "2021-01-01", "2021-01-02", "2021-1-3"


def test_records_keep_order_repeats_and_fields(spark, scratch):
    store = SnapshotStore(scratch)
    body = '[{"Product_id":1},{"Product_id":1},{"Product_id":2,"x":null}]'
    snapshots.backfill(answers(spark, [(1, D1, "2021-01-02 03", 200, body, None)]), store, D1, D1)
    assert stored(spark, store) == {D1: [{"Product_id": 1}, {"Product_id": 1}, {"Product_id": 2, "x": None}]}


def test_product_id_key_is_case_sensitive(spark, scratch):
    store = SnapshotStore(scratch)
    body = '[{"product_id":1},{"Product_id":"12"},{"Product_id":1.5},{"Product_id":null},{"Product_id":7}]'
    snapshots.backfill(answers(spark, [(1, D1, "2021-01-02 03", 200, body, None)]), store, D1, D1)
    typed = snapshots.typed_records(snapshots.read_records(spark, store)).orderBy("pos").collect()
    assert [r.product_id for r in typed] == [None, 12, None, None, 7]


def test_rerun_replaces_only_its_day_and_empty_array_empties(spark, scratch):
    store = SnapshotStore(scratch)
    first = answers(
        spark,
        [
            (1, D1, "2021-01-02 03", 200, '[{"Product_id":1}]', None),
            (2, D2, "2021-01-03 03", 200, '[{"Product_id":2}]', None),
        ],
    )
    snapshots.backfill(first, store, D1, D2)
    snapshots.backfill(answers(spark, [(3, D2, "2021-02-01 00", 200, '[{"Product_id":3}]', None)]), store, D2, D2)
    assert stored(spark, store) == {D1: [{"Product_id": 1}], D2: [{"Product_id": 3}]}
    snapshots.backfill(answers(spark, [(4, D1, "2021-02-02 00", 200, "[]", None)]), store, D1, D1)
    assert stored(spark, store) == {D2: [{"Product_id": 3}]}


def test_failures_are_quarantined_and_keep_stored_days(spark, scratch):
    store = SnapshotStore(scratch)
    snapshots.backfill(answers(spark, [(1, D1, "2021-01-02 03", 200, '[{"Product_id":1}]', None)]), store, D1, D1)
    failing = answers(
        spark,
        [
            (2, D1, "2021-01-05 00", 401, None, None),
            (3, D1, "2021-01-05 01", 500, "Internal Server Error", None),
            (4, D1, "2021-01-05 02", None, None, "read timed out"),
            (5, D1, "2021-01-05 03", 200, "[oops", None),
            (6, D1, "2021-01-05 04", 200, '{"message":"x"}', None),
            (7, D1, "2021-01-05 05", 200, "null", None),
            (8, D1, "2021-01-05 06", 200, None, None),
            (9, D2, "2021-01-05 07", 200, '[{"Product_id":9}]', None),
        ],
    )
    snapshots.backfill(failing, store, D1, D2)
    assert stored(spark, store) == {D1: [{"Product_id": 1}], D2: [{"Product_id": 9}]}
    reasons = {r.response_id: r.reason for r in snapshots.read_quarantine(spark, store).collect()}
    assert reasons == {
        2: "http_error", 3: "http_error", 4: "no_response", 5: "bad_body", 6: "bad_body", 7: "bad_body", 8: "bad_body"
    }
    # Loading the same answers again leaves the store and the quarantine as they were.
    snapshots.backfill(failing, store, D1, D2)
    assert stored(spark, store) == {D1: [{"Product_id": 1}], D2: [{"Product_id": 9}]}
    assert snapshots.read_quarantine(spark, store).count() == 7


def test_latest_good_answer_wins_and_unpadded_dates_match(spark, scratch):
    store = SnapshotStore(scratch)
    rows = [
        (1, "2021-01-03", "2021-01-04 01", 200, '[{"Product_id":1}]', None),
        (2, D3, "2021-01-09 01", 200, '[{"Product_id":2}]', None),
        (3, "2021-01-03", "2021-01-10 01", 503, None, None),
        (4, "2021-01-03", "2021-01-09 01", 200, '[{"Product_id":4}]', None),
    ]
    snapshots.backfill(answers(spark, rows), store, "2021-01-03", "2021-01-03")
    # Answers 2 and 4 share fetched_at; the larger id wins.
    assert stored(spark, store) == {"2021-01-03": [{"Product_id": 4}]}


def test_store_layout_is_one_json_lines_folder_per_day(spark, scratch):
    store = SnapshotStore(scratch)
    rows = [
        (1, D1, "2021-01-02 03", 200, '[{"Product_id":1},{"Product_id":2}]', None),
        (2, D2, "2021-01-03 03", 200, "[]", None),
    ]
    snapshots.backfill(answers(spark, rows), store, D1, D2)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(store.records, "process_date=*")))
    assert folders == ["process_date=2021-01-01", "process_date=2021-01-02"]
    lines = []
    for path in glob.glob(os.path.join(store.records, "process_date=2021-01-01", "*.json")):
        with open(path, encoding="utf-8") as fh:
            lines += [json.loads(line) for line in fh if line.strip()]
    assert sorted(line["pos"] for line in lines) == [0, 1]
    assert all(set(line) == {"pos", "record"} for line in lines)
    empty = []
    for path in glob.glob(os.path.join(store.records, "process_date=2021-01-02", "*.json")):
        with open(path, encoding="utf-8") as fh:
            empty += [json.loads(line) for line in fh if line.strip()]
    assert empty == [{"pos": None, "record": None}]


def test_null_elements_are_stored_as_json_null(spark, scratch):
    store = SnapshotStore(scratch)
    body = '[null, {"Product_id": 1}, null]'
    snapshots.backfill(answers(spark, [(1, D1, "2021-01-02 03", 200, body, None)]), store, D1, D1)
    rows = sorted((r.pos, r.record) for r in snapshots.read_records(spark, store).collect())
    assert [(p, json.loads(r)) for p, r in rows] == [(0, None), (1, {"Product_id": 1}), (2, None)]


def test_readback_reads_only_requested_day_folders(spark, scratch, capsys):
    store = SnapshotStore(scratch)
    rows = [
        (i, f"2021-01-{i:02d}", f"2021-01-{i + 1:02d} 01", 200, f'[{{"Product_id":{i}}}]', None) for i in range(1, 6)
    ]
    snapshots.backfill(answers(spark, rows), store, "2021-01-01", "2021-01-05")
    df = snapshots.read_records(spark, store, "2021-01-02", "2021-01-03")
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert partition_filters and all("process_date" in line and "2021-01-02" in line for line in partition_filters)
    assert sorted(r.process_date.day for r in df.collect()) == [2, 3]


def test_ranges(spark):
    assert date_range(spark, "2021-01-01", "2021-04-18").count() == 108
    assert date_range(spark, "2021-3-7", "2021-03-07").count() == 1
    with pytest.raises(ValueError):
        date_range(spark, "2021-01-02", "2021-01-01")


def test_reversed_backfill_writes_nothing(spark, scratch):
    store = SnapshotStore(scratch)
    with pytest.raises(ValueError):
        snapshots.backfill(answers(spark, [(1, D1, "2021-01-02 03", 200, "[]", None)]), store, D2, D1)
    assert not os.path.exists(store.records)


def test_responses_for_days_parses_both_spellings(spark):
    rows = [
        (1, "2021-3-7", "2021-03-08 01", 200, "[]", None),
        (2, "2021-03-07", "2021-03-08 02", 200, "[]", None),
        (3, "2021-02-30", "2021-03-08 02", 200, "[]", None),
    ]
    got = responses_for_days(answers(spark, rows), "2021-03-07", "2021-03-07").collect()
    assert sorted(r.response_id for r in got) == [1, 2]


def test_load_status_and_replay(spark, scratch):
    rows = [
        (1, D1, "2021-01-02 01", 500, None, None),
        (2, D1, "2021-01-03 01", 200, '[{"Product_id":1},{"Product_id":7}]', None),
        (3, D2, "2021-01-03 01", 404, None, None),
        (4, D3, "2021-01-04 01", 200, "[]", None),
    ]
    capture = answers(spark, rows)
    from reelstat.sources.feed import typed_responses

    report = snapshots.load_status(spark, typed_responses(capture), D1, "2021-01-04").collect()
    status = {r.process_date.isoformat(): tuple(r)[1:] for r in report}
    assert status == {
        "2021-01-01": (2, 1, True, 2),
        "2021-01-02": (1, 1, False, None),
        "2021-01-03": (1, 0, True, 0),
        "2021-01-04": (0, 0, False, None),
    }
    store = SnapshotStore(scratch)
    snapshots.load_all_days(capture, store, pick=snapshots.EARLIEST)
    days = sorted(r.process_date.isoformat() for r in snapshots.replay_quarantined(capture, store, spark).collect())
    assert days == ["2021-01-01", "2021-01-02"]
    assert stored(spark, store) == {D1: [{"Product_id": 1}, {"Product_id": 7}]}
    still_failing = {r.process_date.isoformat() for r in snapshots.open_quarantine(spark, store).collect()}
    assert still_failing == {"2021-01-02"}


def test_out_of_stock_days_per_product(spark, scratch):
    rows = [
        (1, D1, "2021-01-02 01", 200, '[{"Product_id":7},{"Product_id":7},{"Product_id":"8"}]', None),
        (2, D2, "2021-01-03 01", 200, '[{"Product_id":7},{"product_id":8}]', None),
        (3, D2, "2021-01-01 01", 200, '[{"Product_id":9}]', None),
    ]
    store = SnapshotStore(scratch)
    snapshots.load_all_days(answers(spark, rows), store)
    counts = snapshots.out_of_stock_days_per_product(snapshots.read_records(spark, store)).collect()
    got = {r.product_id: (r.days, r.records) for r in counts}
    assert got == {7: (2, 3), 8: (1, 1)}


def test_feed_columns(spark):
    rows = [
        (1, "2021-3-7", "2021-03-08 01", 200, '[{"Product_id":1}]', None),
        (2, "2021-12-31", "2022-01-01 01", None, None, "read timed out"),
        (3, "  ", "2022-01-01 01", 404, None, None),
    ]
    capture = answers(spark, rows)
    nxt = {r.response_id: r.next_day for r in feed_columns.add_days(capture).collect()}
    assert nxt[1] == dt.date(2021, 3, 8) and nxt[2] == dt.date(2022, 1, 1) and nxt[3] is None
    today = dt.date(2021, 8, 23)
    assert {r.response_id: r.day for r in feed_columns.default_date(capture, today).collect()}[3] == today
    keys = {r.file_key for r in feed_columns.snapshot_file_keys(capture).collect()}
    assert keys == {"2021-03-07/2021-03-07.json", "2021-12-31/2021-12-31.json"}
    docs = {r.response_id: json.loads(r.doc) for r in feed_columns.encode_metadata(capture).collect()}
    assert docs[2] == {"response_id": 2, "process_date": "2021-12-31", "status": None, "error": "read timed out"}
    assert docs[1]["process_date"] == "2021-03-07"


def test_snapshot_choice_matches_brute_force_with_ties(spark):
    import random

    rnd = random.Random(5)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for response_id in rnd.sample(range(1, 10_000), 300):
        day = dt.date(2021, 1, rnd.randint(1, 6))
        fetched = base + dt.timedelta(hours=rnd.randint(0, 3))  # few distinct times: many ties
        rows.append((day, response_id, fetched, rnd.randint(0, 50)))
    good = spark.createDataFrame(
        rows, "process_date date, response_id bigint, fetched_at timestamp_ntz, records bigint"
    )
    for pick, best in ((snapshots.LATEST, max), (snapshots.EARLIEST, min)):
        expect = {}
        for day in {r[0] for r in rows}:
            winner = best((r for r in rows if r[0] == day), key=lambda r: (r[2], r[1]))
            expect[day] = (winner[1], winner[2], winner[3])
        chosen = snapshots.choose_among(good, pick).collect()
        got = {r.process_date: (r.response_id, r.fetched_at, r.records) for r in chosen}
        assert got == expect


def test_periods_out_of_stock_skip_missing_days_and_end_at_empty_ones(spark):
    stored = {1: [5, 5, 7], 2: [5], 4: [5, 7], 5: [], 6: [5, 7]}  # no snapshot of day 3
    rows = [(dt.date(2021, 1, day), i, f'{{"Product_id": {p}}}') for day, own in stored.items() for i, p in enumerate(own)]
    records = spark.createDataFrame([*rows, (dt.date(2021, 1, 5), 0, '{"product_id": 5}')], "process_date date, pos int, record string")
    days = spark.createDataFrame([(dt.date(2021, 1, day),) for day in stored], "process_date date")
    found = sorted((r.product_id, r.first_day.day, r.last_day.day, r.days) for r in snapshots.stock_out_periods(records, days).collect())
    assert found == [(5, 1, 4, 3), (5, 6, 6, 1), (7, 1, 1, 1), (7, 4, 4, 1), (7, 6, 6, 1)]


def test_fields_are_told_apart_by_spelling_and_type(spark):
    """Records are made up, odd ones included."""
    bodies = ['{"a":1,"a":"x","A ":null}', '{"a":1.5,"b":{"c":[1]},"d":[],"e":true}', '"{x"', "[1]", "{}", '{"\\u0061":1e300}']
    records = spark.createDataFrame([(dt.date(2021, 1, i), i, body) for i, body in enumerate(bodies, 1)], "process_date date, pos int, record string")
    found = {(r.field, r.type): (r.records, r.first_day.day, r.last_day.day) for r in snapshots.field_profile(records).collect()}
    assert found == {
        ("a", "string"): (1, 1, 1), ("A ", "null"): (1, 1, 1), ("a", "number"): (2, 2, 6),
        ("b", "object"): (1, 2, 2), ("d", "array"): (1, 2, 2), ("e", "boolean"): (1, 2, 2),
    }
