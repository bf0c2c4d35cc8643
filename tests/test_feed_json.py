"""Which bodies count as a JSON array, and how their elements are kept. All bodies are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelstat.functions import dates, feed_json
from reelstat.plans import snapshots
from reelstat.plans.snapshots import SnapshotStore
from reelstat.sources.tables import schema_of

GOOD = {
    "[]": [],
    " [1, null] ": ["1", "null"],
    '["abc", "1", 1, "a\\"b"]': ['"abc"', '"1"', "1", '"a\\"b"'],
    "[1234567890.12345678901234]": ["1234567890.12345678901234"],
    '[{"Product_id":5}, [2]]': ['{"Product_id":5}', "[2]"],
    '[1e400, {"a":[-1e400]}]': ["1e999", '{"a":[-1e999]}'],
    '["Infinity", "NaN"]': ['"Infinity"', '"NaN"'],
    '[{"a":1,"a":2}, "x", null]': ['{"a":1,"a":2}', '"x"', "null"],
}
BAD = ["[1] [2]", "[1],[2]", "['a']", '["a\tb"]', "[1", "1", "null", '{"a":[1]}', "", "[1]]", "[NaN]", "[-Infinity]", '[{"Product_id":NaN}]', "[1],[]] x", '[1],["end"]]', None]


def test_only_strict_arrays_are_good(spark):
    rows = spark.createDataFrame([(b,) for b in [*GOOD, *BAD]], "body string")
    found = {r.body: (r.n, r.records) for r in rows.select("body", feed_json.array_length("body").alias("n"), feed_json.parse_records("body").alias("records")).collect()}
    assert found == {**{b: (len(r), r) for b, r in GOOD.items()}, **{b: (None, None) for b in BAD}}


def test_string_elements_have_no_product_id(spark):
    row = spark.createDataFrame([('["{\\"Product_id\\":5}"]',)], "body string").select(F.explode(feed_json.parse_records("body")).alias("r"))
    assert row.select(feed_json.product_id("r")).first()[0] is None


def test_invalid_body_leaves_the_stored_day_alone(spark, scratch):
    store = SnapshotStore(scratch)
    at = dt.datetime(2021, 3, 8)
    for i, body in enumerate(["[1]", "[1],[]] x"]):
        snapshots.load_all_days(spark.createDataFrame([(i, "2021-3-7", at, 200, body, None)], schema_of("stock_feed")), store)
    assert [r.record for r in snapshots.read_records(spark, store).collect()] == ["1"]
    assert [(r.response_id, r.reason) for r in snapshots.read_quarantine(spark, store).collect()] == [(1, "bad_body")]


def test_days_need_four_digit_years(spark):
    texts = ["2021-3-7", "2021-03-07", "21-3-7", "2021-003-07", "12021-03-07", "2021-02-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", dates.parse_day("t").alias("d")).collect()
    assert [r.t for r in rows if r.d] == texts[:2]
    assert set(texts[:2]) <= set(dates.day_spellings(dt.date(2021, 3, 7)))
