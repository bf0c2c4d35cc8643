"""The streaming load on made-up answers landing in two rounds, with a restart.

All answers are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from reelstat.plans import snapshots
from reelstat.plans.snapshots import SnapshotStore
from reelstat.sources.feed import read_capture_stream
from reelstat.sources.tables import schema_of
from reelstat.streaming.incremental import start_incremental_load


def land(spark, landing, rows):
    typed = [(r[0], r[1], dt.datetime.strptime(r[2], "%Y-%m-%d %H"), r[3], r[4], r[5]) for r in rows]
    spark.createDataFrame(typed, schema_of("stock_feed")).coalesce(1).write.mode("append").parquet(landing)


def run(spark, landing, store, end, checkpoint):
    query = start_incremental_load(read_capture_stream(spark, landing, 1), store, "2021-07-19", end, checkpoint)
    query.awaitTermination()
    return sum(p["numInputRows"] for p in query.recentProgress)


def contents(spark, store):
    out = {}
    for r in snapshots.read_records(spark, store).collect():
        out.setdefault(r.process_date.isoformat(), []).append((r.pos, json.loads(r.record)))
    return {k: [rec for _, rec in sorted(v, key=lambda x: x[0])] for k, v in out.items()}


def test_restart_loads_only_new_answers_and_later_days(spark, scratch):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    store = SnapshotStore(os.path.join(scratch, "store"))
    land(spark, landing, [
        (1, "2021-07-18", "2021-07-19 01", 200, '[{"Product_id":0}]', None),  # before start: ignored
        (2, "2021-07-19", "2021-07-20 01", 200, '[{"Product_id":1}]', None),
        (3, "2021-07-20", "2021-07-21 01", 500, None, None),
    ])
    land(spark, landing, [
        (4, "2021-07-21", "2021-07-22 01", 200, '[{"Product_id":3}]', None),  # after the first end: parked
        (5, "2021-07-20", "2021-07-22 02", 200, "[]", None),
    ])
    assert run(spark, landing, store, "2021-07-20", checkpoint) == 5
    assert contents(spark, store) == {"2021-07-19": [{"Product_id": 1}]}
    assert {r.response_id for r in snapshots.read_quarantine(spark, store).collect()} == {3}

    land(spark, landing, [
        (6, "2021-07-19", "2021-07-25 01", 200, '[{"Product_id":6}]', None),  # newer: replaces the day
        (7, "2021-07-19", "2021-07-19 23", 200, '[{"Product_id":7}]', None),  # older, arrives late: ignored
    ])
    assert run(spark, landing, store, "2021-07-21", checkpoint) == 2
    assert contents(spark, store) == {"2021-07-19": [{"Product_id": 6}], "2021-07-21": [{"Product_id": 3}]}

    # Nothing new: a restart processes no answers and changes nothing.
    assert run(spark, landing, store, "2021-07-21", checkpoint) == 0
    assert contents(spark, store) == {"2021-07-19": [{"Product_id": 6}], "2021-07-21": [{"Product_id": 3}]}


def test_restart_with_a_later_end_needs_no_new_answer(spark, scratch):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    store = SnapshotStore(os.path.join(scratch, "store"))
    land(spark, landing, [
        (1, "2021-07-20", "2021-07-21 01", 200, '[{"Product_id":1}]', None),
        (2, "2021-07-22", "2021-07-23 01", 200, '[{"Product_id":2}]', None),
        (3, "2021-07-22", "2021-07-23 02", 404, None, None),
        (4, "2021-7-32", "2021-07-23 02", 200, "[]", None),  # no such day
    ])
    run(spark, landing, store, "2021-07-20", checkpoint)
    assert {(r.response_id, r.reason) for r in snapshots.read_quarantine(spark, store).collect()} == {(4, "bad_day")}
    assert run(spark, landing, store, "2021-07-22", checkpoint) == 0
    assert contents(spark, store) == {"2021-07-20": [{"Product_id": 1}], "2021-07-22": [{"Product_id": 2}]}
    assert {(r.response_id, r.reason) for r in snapshots.read_quarantine(spark, store).collect()} == {(4, "bad_day"), (3, "http_error")}


def test_live_source_stream_asks_each_day_once(spark, scratch):
    from reelstat.sources.feed_source import register

    folder = os.path.join(scratch, "answers")
    os.makedirs(folder)
    for day, body in {"2021-07-19": '[{"Product_id": 1}]', "2021-07-20": "[]", "2021-07-21": '[{"Product_id": 3}]'}.items():
        with open(os.path.join(folder, f"{day}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    register(spark)
    store = SnapshotStore(os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def run_to(end):
        stream = (
            spark.readStream.format("outofstock_feed")
            .option("transport", "files")
            .option("path", folder)
            .option("date_from", "2021-07-19")
            .option("date_to", end)
            .load()
        )
        query = start_incremental_load(stream, store, "2021-07-19", end, checkpoint)
        query.awaitTermination()
        return sum(p["numInputRows"] for p in query.recentProgress)

    assert run_to("2021-07-20") == 2
    assert contents(spark, store) == {"2021-07-19": [{"Product_id": 1}]}
    assert run_to("2021-07-22") == 2
    assert contents(spark, store) == {"2021-07-19": [{"Product_id": 1}], "2021-07-21": [{"Product_id": 3}]}
    assert {r.process_date.isoformat() for r in snapshots.read_quarantine(spark, store).collect()} == {"2021-07-22"}
