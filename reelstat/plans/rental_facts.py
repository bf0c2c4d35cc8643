"""A wide table of rentals that reports can share, stored by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import as_date
from reelstat.functions.durations import rental_hours
from reelstat.sources.tables import RentalTables

SCHEMA = (
    "rental_id bigint, film_id bigint, store_id int, city_id bigint, category_ids array<bigint>, "
    "hours decimal(18,2), paid decimal(15,2), month date"
)
COLUMNS = ["rental_id", "month", "film_id", "store_id", "city_id", "category_ids", "hours", "paid"]


def build(t: RentalTables) -> DataFrame:
    """Each rental once, with its copy's film, store and categories, its renter's city, hours and payments.

    ``category_ids`` lists the film's category rows in ascending order, repeats kept. ``hours``
    is NULL for an open rental, ``paid`` without a known amount. Rentals are the left side of
    every join and meet one row per key, so none is lost or repeated.
    """
    categories = t.film_category.groupBy("film_id").agg(F.sort_array(F.collect_list("category_id")).alias("category_ids"))
    copies = t.inventory.select("inventory_id", "film_id", "store_id").join(categories, "film_id", "left")
    homes = t.renter.select("customer_id", "address_id").join(t.address.select("address_id", "city_id"), "address_id")
    paid = t.payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(F.sum("amount").cast("decimal(15,2)").alias("paid"))
    return (
        t.rental.select(
            "rental_id",
            "inventory_id",
            "customer_id",
            F.trunc("rental_date", "month").alias("month"),
            rental_hours("rental_date", "return_date").alias("hours"),
        )
        .join(paid, "rental_id", "left")
        .join(copies, "inventory_id", "left")
        .join(homes.select("customer_id", "city_id"), "customer_id", "left")
        .withColumn("category_ids", F.coalesce("category_ids", F.array().cast("array<bigint>")))
        .select(*COLUMNS)
    )


def store(facts: DataFrame, path: str) -> None:
    """Write the facts below ``path``, one folder per month; only months in ``facts`` are replaced.

    Rows are dealt out by month first; Spark splits large months and joins small ones, so that
    files have a reasonable size.
    """
    dealt = facts.hint("rebalance", "month")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read(spark: SparkSession, path: str, first: dt.date | str | None = None, last: dt.date | str | None = None) -> DataFrame:
    """The stored facts, or those from month ``first`` to month ``last``, read from their folders only."""
    facts = spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
    if first is not None:
        facts = facts.where(F.col("month") >= F.trunc(F.lit(as_date(first)), "month"))
    if last is not None:
        facts = facts.where(F.col("month") <= F.lit(as_date(last)))
    return facts
