"""Stock changes reported batch by batch and corrected by late answers. All answers are made up."""

from __future__ import annotations

import datetime as dt
import json

from reelstat.plans.snapshots import SnapshotStore
from reelstat.sources.tables import schema_of
from reelstat.streaming import stock_changes


def test_late_answers_correct_their_day_and_the_next(spark, scratch):
    store, changes = SnapshotStore(f"{scratch}/store"), f"{scratch}/changes"

    def report(*answers):
        rows = [(i, day, dt.datetime(2021, 2, 1, hour), 200, body if isinstance(body, str) else json.dumps([{"Product_id": p} for p in body]), None) for i, day, hour, body in answers]
        stock_changes.report_batch(spark.createDataFrame(rows, schema_of("stock_feed")), store, changes)
        return {(r.process_date.day, r.product_id, r.change) for r in stock_changes.read_changes(spark, changes).collect()}

    assert report((1, "2021-1-1", 1, [5, 5]), (2, "2021-01-04", 1, [5, 7])) == {(1, 5, "out"), (4, 7, "out")}
    # An empty snapshot arrives late between the two.
    late = {(1, 5, "out"), (2, 5, "back"), (4, 5, "out"), (4, 7, "out")}
    assert report((3, "2021-01-02", 2, [])) == late
    # A failed answer and one older than the stored snapshot change nothing.
    assert report((4, "2021-01-04", 3, "[oops"), (5, "2021-01-02", 1, [9])) == late
    # A repeated answer with the same products as the day before takes all changes of its day back.
    assert report((6, "2021-01-02", 5, [5])) == {(1, 5, "out"), (4, 7, "out")}
