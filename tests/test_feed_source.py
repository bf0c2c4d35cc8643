"""The feed data source with saved answers in a folder, and a load through it.

The saved answers are made up for the test; no server is started.
"""

from __future__ import annotations

import json
import os

import pytest

from reelstat.plans import snapshots
from reelstat.plans.snapshots import SnapshotStore
from reelstat.sources.feed_source import register


def _save(folder, answers):
    os.makedirs(folder, exist_ok=True)
    for day, body in answers.items():
        with open(os.path.join(folder, f"{day}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)


def test_one_row_per_day_and_missing_days_answer_404(spark, scratch):
    folder = os.path.join(scratch, "answers")
    _save(folder, {"2021-01-01": '[{"Product_id": 1}]', "2021-01-03": "[oops"})
    register(spark)
    df = (
        spark.read.format("outofstock_feed")
        .option("transport", "files")
        .option("path", folder)
        .option("date_from", "2021-01-01")
        .option("date_to", "2021-01-04")
        .option("max_partitions", "2")
        .load()
    )
    rows = {r.process_date: (r.status, r.body) for r in df.collect()}
    assert rows == {
        "2021-01-01": (200, '[{"Product_id": 1}]'),
        "2021-01-02": (404, None),
        "2021-01-03": (200, "[oops"),
        "2021-01-04": (404, None),
    }
    assert df.rdd.getNumPartitions() == 2


def test_reversed_range_is_refused(spark, scratch):
    register(spark)
    with pytest.raises(Exception, match="before"):
        spark.read.format("outofstock_feed").option("transport", "files").option("path", scratch).option(
            "date_from", "2021-01-02"
        ).option("date_to", "2021-01-01").load().collect()


def test_fetch_and_backfill_keeps_answers_and_loads_good_days(spark, scratch):
    folder = os.path.join(scratch, "answers")
    _save(folder, {"2021-01-01": '[{"Product_id": 1}, {"Product_id": 1}]', "2021-01-02": "[]", "2021-01-03": '{"message": "x"}'})
    store = SnapshotStore(os.path.join(scratch, "store"))
    options = {"transport": "files", "path": folder}
    snapshots.fetch_and_backfill(spark, store, "2021-01-01", "2021-01-04", options)
    records = snapshots.read_records(spark, store).collect()
    assert sorted((r.process_date.isoformat(), r.pos, json.loads(r.record)["Product_id"]) for r in records) == [
        ("2021-01-01", 0, 1),
        ("2021-01-01", 1, 1),
    ]
    reasons = sorted((r.process_date.isoformat(), r.reason) for r in snapshots.read_quarantine(spark, store).collect())
    assert reasons == [("2021-01-03", "bad_body"), ("2021-01-04", "http_error")]
    assert snapshots.read_capture_log(spark, store).count() == 4
    assert snapshots.read_capture_log(spark, store, "2021-01-02", "2021-01-03").count() == 2


def test_connection_failure_becomes_a_no_response_row(spark, monkeypatch):
    # Made-up credentials; nothing listens on the address, so every request fails to connect.
    monkeypatch.setenv("FEED_TEST_USER", "someone")
    monkeypatch.setenv("FEED_TEST_PASSWORD", "not-a-real-password")
    register(spark)
    rows = (
        spark.read.format("outofstock_feed")
        .option("url", "http://127.0.0.1:9")
        .option("username_env", "FEED_TEST_USER")
        .option("password_env", "FEED_TEST_PASSWORD")
        .option("timeout", "2")
        .option("date_from", "2021-01-01")
        .option("date_to", "2021-01-02")
        .load()
        .collect()
    )
    assert sorted(r.process_date for r in rows) == ["2021-01-01", "2021-01-02"]
    assert all(r.status is None and r.body is None and r.error for r in rows)


class _Answer:
    def __init__(self, status, payload):
        self.status = status
        self._payload = payload

    def read(self):
        return self._payload.encode("utf-8")

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_logs_in_then_asks_for_the_day(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from reelstat.sources import feed_source

    # Made-up credentials and token; the requests are answered in-process.
    monkeypatch.setenv("FEED_TEST_USER", "someone")
    monkeypatch.setenv("FEED_TEST_PASSWORD", "not-a-real-password")
    seen = []

    def fake_urlopen(request, timeout=None):
        seen.append((request.get_method(), request.full_url, dict(request.header_items()), request.data, timeout))
        if request.full_url.endswith("/auth"):
            return _Answer(200, '{"access_token": "token-made-up-for-test"}')
        if json.loads(request.data)["date"] == "2021-01-02":
            raise urllib.error.HTTPError(request.full_url, 500, "boom", {}, io.BytesIO(b"Internal Server Error"))
        return _Answer(200, '[{"Product_id": 7}]')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    options = {
        "url": "http://feed.invalid/",
        "username_env": "FEED_TEST_USER",
        "password_env": "FEED_TEST_PASSWORD",
        "timeout": "5",
    }
    ok, failed = feed_source._fetch_all(options, ["2021-01-01", "2021-01-02"])
    assert len(seen) == 3  # one login for both days
    assert ok[1:2] + ok[3:] == ("2021-01-01", 200, '[{"Product_id": 7}]', None)
    assert failed[1:2] + failed[3:] == ("2021-01-02", 500, "Internal Server Error", None)
    method, url, headers, body, timeout = seen[0]
    assert (method, url, timeout) == ("POST", "http://feed.invalid/auth", 5.0)
    assert json.loads(body) == {"username": "someone", "password": "not-a-real-password"}
    method, url, headers, body, _ = seen[1]
    assert (method, url) == ("GET", "http://feed.invalid/out_of_stock")
    assert headers["Authorization"] == "JWT token-made-up-for-test"
    assert json.loads(body) == {"date": "2021-01-01"}


def test_an_expired_login_is_renewed_once(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from reelstat.sources import feed_source

    logins = []

    # Made-up tokens; the first one only serves one day, and 2021-01-04 is always refused.
    def fake_urlopen(request, timeout=None):
        if request.full_url.endswith("/auth"):
            logins.append(request)
            return _Answer(200, json.dumps({"access_token": f"made-up-{len(logins)}"}))
        day = json.loads(request.data)["date"]
        if day == "2021-01-04" or (day > "2021-01-01" and request.get_header("Authorization") == "JWT made-up-1"):
            raise urllib.error.HTTPError(request.full_url, 401, "expired", {}, io.BytesIO(b""))
        return _Answer(200, "[]")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    rows = feed_source._fetch_all({"url": "http://feed.invalid"}, [f"2021-01-0{i}" for i in range(1, 5)])
    assert [row[3] for row in rows] == [200, 200, 200, 401]
    assert len(logins) == 3


def test_a_stream_that_starts_in_the_future_never_asks_for_earlier_days():
    from reelstat.sources.feed_source import FeedStreamReader

    reader = FeedStreamReader({"date_from": "2999-01-01", "date_to": "2999-01-05"})
    assert reader.latestOffset() == reader.initialOffset()
    assert reader.partitions(reader.initialOffset(), reader.latestOffset()) == []


def test_recorded_answers_fail_as_they_would_over_http(spark, scratch):
    """Refused logins, broken connections and cut-off answers cost their own day only. Answers are made up."""
    answers = [
        ("2021-01-01", 200, "[]", None),
        ("2021-01-02", 401, "login refused", None),
        ("2021-01-03", None, None, "read timed out"),
        ("2021-01-04", None, "[1, 2", "connection reset"),
        ("2021-01-05", 200, "[1, 2", None),
        ("2021-01-06", 200, None, None),
        ("2021-01-08", 200, '[{"Product_id": 5}]', None),
    ]
    folder = f"file://{scratch}/recorded"
    spark.createDataFrame(answers, "process_date string, status int, body string, error string").write.partitionBy("process_date").parquet(folder)
    options = {"transport": "recorded", "path": folder, "max_partitions": "2"}
    found = snapshots.fetch_report(snapshots.fetch_answers(spark, "2021-01-01", "2021-01-08", options)).collect()
    reasons = [None, "http_error", "no_response", "no_response", "bad_body", "bad_body", "no_response", None]
    given = {day: (status, body) for day, status, body, _ in answers}
    assert [(r.status, r.body) for r in sorted(found)] == [given.get(f"2021-01-0{d}", (None, None)) for d in range(1, 9)]
    assert [r.reason for r in sorted(found)] == reasons
