"""A Spark data source that asks the out-of-stock feed for each day of a range.

Registered under the name ``outofstock_feed``. Every day is one input partition,
fetched by an executor, so days are requested in parallel and no answer passes
through the driver. Rows have the same columns as the captured answers table
(``response_id, process_date, fetched_at, status, body, error``), so the snapshot
loader treats live and captured answers alike.

Options:

``date_from``, ``date_to``
    Inclusive day range (``YYYY-MM-DD``); a reversed range is refused.
``transport``
    ``http`` (default), ``files`` or ``recorded``.
``url``
    For ``http``: the feed's base URL. Each partition logs in with ``POST <url>/auth``
    (JSON ``username``/``password``; the answer holds ``access_token``), then asks for
    its days by ``GET <url>/out_of_stock`` with header ``Authorization: JWT <token>`` and
    JSON body ``{"date": "YYYY-MM-DD"}``. It logs in again if the token expires.
``username_env``, ``password_env``
    Names of environment variables on the executors holding the login, so the
    credentials never appear in plans or logs.
``timeout``
    Seconds before a request is abandoned (default 30). A timeout or connection
    error becomes a row with NULL status and the error text.
``path``
    For ``files``: a folder of saved answers named ``YYYY-MM-DD.json``; a missing
    file answers 404.
    For ``recorded``: a folder of recorded answers, Parquet files with ``status``, ``body`` and
    ``error`` below ``process_date=YYYY-MM-DD``, on any file system that Arrow can open. They
    go through the same steps as answers over HTTP: a NULL status is a broken connection.
``max_partitions``
    Caps how many days are fetched at once by grouping days into this many
    partitions.

The streaming reader's offset is the last day handed out. Each micro-batch asks
for the days after it up to ``date_to`` and never beyond yesterday (a day is asked
for once it is over), so a restart from the checkpoint fetches only new days.
"""

from __future__ import annotations

import datetime as dt
import http.client
import io
import json
import os
import random
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyarrow.dataset import dataset
from pyarrow.fs import FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = (
    "response_id bigint, process_date string, fetched_at timestamp_ntz, status int, body string, error string"
)


def _day(value: str) -> dt.date:
    year, month, day = (int(p) for p in value.strip().split("-"))
    return dt.date(year, month, day)


def _days(lo: dt.date, hi: dt.date) -> list[str]:
    return [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]


class DaysPartition(InputPartition):
    """A group of days fetched one after another by one task."""

    def __init__(self, days: list[str]):
        super().__init__(days)
        self.days = days


def _split(days: list[str], max_partitions: int | None) -> list[DaysPartition]:
    if not days:
        return []
    n = len(days) if not max_partitions else max(1, min(len(days), max_partitions))
    return [DaysPartition(days[i::n]) for i in range(n)]


def _row(day: str, status: int | None, body: str | None, error: str | None) -> tuple:
    """One answer row; ``fetched_at`` is the UTC wall clock, stored without a zone."""
    fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (random.getrandbits(63), day, fetched_at, status, body, error)


class HttpFeed:
    """Asks for days over HTTP with one login, renewed when the feed no longer accepts it."""

    def __init__(self, options: dict):
        self.options = options
        self.token: str | None = None

    def _send(self, method: str, path: str, content: dict, **headers: str) -> tuple[int, str | None]:
        request = urllib.request.Request(
            f"{self.options['url'].rstrip('/')}/{path}",
            data=json.dumps(content).encode(),
            headers={"content-type": "application/json", **headers},
            method=method,
        )
        with urllib.request.urlopen(request, timeout=float(self.options.get("timeout", "30"))) as res:
            try:
                return res.status, res.read().decode("utf-8")
            except http.client.IncompleteRead as exc:  # keep what came of a cut-off answer
                return res.status, exc.partial.decode("utf-8", "replace")

    def _ask(self, day: str) -> tuple[int, str | None]:
        if self.token is None:
            login = {name: os.environ.get(self.options.get(f"{name}_env", ""), "") for name in ("username", "password")}
            self.token = json.loads(self._send("POST", "auth", login)[1])["access_token"]
        return self._send("GET", "out_of_stock", {"date": day}, Authorization=f"JWT {self.token}")

    def fetch(self, day: str) -> tuple:
        """The day's answer as a row; every failure becomes a row too."""
        used_before = self.token is not None
        try:
            try:
                status, body = self._ask(day)
            except urllib.error.HTTPError as exc:
                if exc.code != 401 or not used_before:
                    raise
                self.token = None  # expired since an earlier day
                status, body = self._ask(day)
            return _row(day, status, body, None)
        except urllib.error.HTTPError as exc:
            try:
                text = exc.read().decode("utf-8", "replace") or None
            except (http.client.HTTPException, OSError):
                text = None  # the status is known even if the body broke off
            return _row(day, exc.code, text, None)
        except http.client.IncompleteRead as exc:
            return _row(day, None, exc.partial.decode("utf-8", "replace") or None, str(exc))
        except (http.client.HTTPException, OSError, KeyError, TypeError, ValueError) as exc:
            return _row(day, None, None, str(exc) or type(exc).__name__)


class RecordedFeed(HttpFeed):
    """Gives recorded answers to the requests that would go over HTTP."""

    def _send(self, method: str, path: str, content: dict, **headers: str) -> tuple[int, str | None]:
        if path == "auth":
            return 200, json.dumps({"access_token": "recorded"})
        files, folder = FileSystem.from_uri(self.options["path"])
        folder = f"{folder}/process_date={content['date']}"
        if files.get_file_info(folder).type == FileType.NotFound:
            raise ConnectionError("no answer")
        answer = dataset(folder, filesystem=files).to_table(columns=["status", "body", "error"]).to_pylist()[0]
        status, body = answer["status"], answer["body"]
        if status is None and body is None:
            raise ConnectionError(answer["error"])
        if status is None:
            raise http.client.IncompleteRead(body.encode())
        if status >= 400:
            raise urllib.error.HTTPError(path, status, "", None, io.BytesIO((body or "").encode()))
        return status, body


def _fetch_file(options: dict, day: str) -> tuple:
    path = os.path.join(options["path"], f"{day}.json")
    if not os.path.exists(path):
        return _row(day, 404, None, None)
    with open(path, encoding="utf-8") as fh:
        return _row(day, 200, fh.read(), None)


def _fetch_all(options: dict, days: list[str]) -> Iterator[tuple]:
    """Answers of one partition's days, one after another."""
    if options.get("transport", "http") == "files":
        return (_fetch_file(options, day) for day in days)
    client = RecordedFeed if options.get("transport") == "recorded" else HttpFeed
    return map(client(options).fetch, days)


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        lo, hi = _day(options["date_from"]), _day(options["date_to"])
        if hi < lo:
            raise ValueError(f"date_to {hi} is before date_from {lo}")
        self.days = _days(lo, hi)

    def partitions(self) -> list[DaysPartition]:
        cap = self.options.get("max_partitions")
        return _split(self.days, int(cap) if cap else None)

    def read(self, partition: DaysPartition) -> Iterator[tuple]:
        yield from _fetch_all(self.options, partition.days)


class FeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.first = _day(options["date_from"])
        self.last = _day(options["date_to"])
        if self.last < self.first:
            raise ValueError(f"date_to {self.last} is before date_from {self.first}")

    def initialOffset(self) -> dict:
        return {"day": (self.first - dt.timedelta(days=1)).isoformat()}

    def latestOffset(self) -> dict:
        yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        before_first = self.first - dt.timedelta(days=1)
        return {"day": max(before_first, min(self.last, yesterday)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[DaysPartition]:
        lo = _day(start["day"]) + dt.timedelta(days=1)
        hi = _day(end["day"])
        cap = self.options.get("max_partitions")
        return _split(_days(lo, hi) if lo <= hi else [], int(cap) if cap else None)

    def read(self, partition: DaysPartition) -> Iterator[tuple]:
        yield from _fetch_all(self.options, partition.days)

    def commit(self, end: dict) -> None:
        """Nothing to release: the checkpoint already records the offset."""


class FeedDataSource(DataSource):
    """Answers of the out-of-stock feed, one request per day."""

    @classmethod
    def name(cls) -> str:
        return "outofstock_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("outofstock_feed")`` available in this session."""
    spark.dataSource.register(FeedDataSource)
