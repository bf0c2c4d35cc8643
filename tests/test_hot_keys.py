"""Joins on a key that holds half of all rows are split over several tasks.

Broadcasts are off and the skew thresholds fit the small tables, so the plans are those of
large tables. The tables are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.plans import jobs

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}
ROWS = 40_000


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    """A city, an address and a renter that half of all rows belong to, in eight files a table."""
    root = str(tmp_path_factory.mktemp("hot"))

    def save(to: str, rows: int, **columns):
        table = spark.range(0, rows, 1, 8).select(*(c.alias(k) for k, c in columns.items()))
        table.write.parquet(f"{root}/{to}.parquet")

    row = F.col("id")

    def half_on_one(keys: int):
        return F.when(row % 2 == 0, F.lit(1)).otherwise(row % keys).cast("long")

    moment = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    save("city", 600, city_id=row, city=F.concat(F.lit("a-"), row))
    save("address", ROWS, address_id=row, city_id=half_on_one(600))
    save("renter", ROWS, customer_id=row, address_id=half_on_one(ROWS), active=(row % 3 % 2).cast("int"))
    save("rental", ROWS, rental_id=row, inventory_id=row % 5000, customer_id=half_on_one(ROWS), rental_date=moment, return_date=moment)
    save("inventory", 5000, inventory_id=row, film_id=row % 900)
    save("film_category", 900, film_id=row, category_id=row % 9)
    save("category", 9, category_id=row, name=F.concat(F.lit("c"), row))
    save("film", 900, film_id=row)

    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield root
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", ["left_join", "window_conditional_sum", "segment_category_rental_hours", "join_chain"])
def test_hot_key_is_split(spark, hot_tables, name):
    result = getattr(jobs, name)(spark, hot_tables)
    assert result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan.split("Initial Plan")[0]
