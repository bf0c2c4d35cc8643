"""The JDBC slice reader, with the database calls answered from in-memory rows.

No database is started: ``DataFrameReader.jdbc`` is replaced for the test and
records how it was called. The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.readwriter import DataFrameReader

from reelstat.sources import jdbc


def test_reads_in_key_slices_with_the_declared_schema(spark, monkeypatch):
    calls = []
    rows = [
        (1, dt.datetime(2021, 1, 1), 10, 5, None, 1, dt.datetime(2021, 1, 2)),
        (9, dt.datetime(2021, 1, 3), 11, None, None, 2, dt.datetime(2021, 1, 4)),
    ]
    columns = (
        "RENTAL_ID int, RENTAL_DATE timestamp, INVENTORY_ID int, CUSTOMER_ID int, "
        "RETURN_DATE timestamp, STAFF_ID int, LAST_UPDATE timestamp"
    )

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append(
            {"table": table, "column": column, "lower": lowerBound, "upper": upperBound,
             "n": numPartitions, "props": dict(properties or {})}
        )
        if "MIN(" in table:
            return spark.createDataFrame([(1, 9)], "LO long, HI long")
        return spark.createDataFrame(rows, columns)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = jdbc.read_slices(spark, "jdbc:example://db", "rental", 4, {"user": "someone"})
    assert calls[0]["table"].startswith("(SELECT MIN(rental_id)")
    assert calls[1] == {
        "table": "rental",
        "column": "rental_id",
        "lower": 1,
        "upper": 10,
        "n": 4,
        "props": {"user": "someone", "fetchsize": "10000"},
    }
    assert [f.simpleString() for f in df.schema.fields] == [
        "rental_id:bigint",
        "rental_date:timestamp_ntz",
        "inventory_id:bigint",
        "customer_id:bigint",
        "return_date:timestamp_ntz",
        "staff_id:int",
        "last_update:timestamp_ntz",
    ]
    assert sorted(r.rental_id for r in df.collect()) == [1, 9]
