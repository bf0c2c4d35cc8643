"""Each film's rental count and revenue, kept up to date from new rows only.

A *totals store* is one folder whose parts hold one folder per batch, numbered from 0:

``totals/batch=N``
    Every film's totals after batch N, made of those after batch N - 1 and the new rows.
``waiting/batch=N``
    What was paid for rentals that had not arrived by batch N.
``rentals/batch=N``
    The film of each rental of batch N, to find later payments' films; never counted again.

A batch only reads what earlier ones left and rewrites its own folders, so repeating it, also
after a failure half-way, changes nothing. Its totals are written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import read_part

TOTALS = "film_id bigint, rentals bigint, paid decimal(15,2)"
WAITING = "rental_id bigint, paid decimal(15,2)"
RENTALS = "rental_id bigint, film_id bigint"


def _after(spark: SparkSession, store: str, part: str, batch: int, schema: str) -> DataFrame:
    """A part as batch ``batch`` left it; empty before the first."""
    return read_part(spark, f"{store.rstrip('/')}/{part}/batch={batch}", schema)


def _write(rows: DataFrame, store: str, part: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/{part}/batch={batch}")


def add_batch(store: str, batch: int, rentals: DataFrame, payments: DataFrame, inventory: DataFrame) -> None:
    """Count new ``rentals`` and ``payments`` in; each row of theirs belongs to one batch.

    Batches are numbered without gaps. Rentals of unknown copies and payments without a
    rental count for no film. NULL amounts are ignored.
    """
    spark = inventory.sparkSession
    films = rentals.select("rental_id", "inventory_id").join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
    _write(films.select("rental_id", "film_id"), store, "rentals", batch)

    paid = payments.where(F.col("rental_id").isNotNull()).select("rental_id", F.col("amount").cast("decimal(15,2)").alias("paid"))
    paid = paid.union(_after(spark, store, "waiting", batch - 1, WAITING)).groupBy("rental_id").agg(F.sum("paid").cast("decimal(15,2)").alias("paid"))
    known = read_part(spark, f"{store.rstrip('/')}/rentals", f"{RENTALS}, batch int").where(F.col("batch") <= batch)
    _write(paid.join(known, "rental_id", "left_anti"), store, "waiting", batch)

    new = _after(spark, store, "rentals", batch, RENTALS)
    changes = (
        _after(spark, store, "totals", batch - 1, TOTALS)
        .union(new.groupBy("film_id").agg(F.count(F.lit(1)), F.lit(None).cast("decimal(15,2)")))
        .union(paid.join(known, "rental_id").groupBy("film_id").agg(F.lit(0).cast("bigint"), F.sum("paid").cast("decimal(15,2)")))
    )
    totals = changes.where(F.col("film_id").isNotNull()).groupBy("film_id")
    _write(totals.agg(F.sum("rentals").alias("rentals"), F.sum("paid").cast("decimal(15,2)").alias("paid")), store, "totals", batch)


def totals(film: DataFrame, store: str, batch: int) -> DataFrame:
    """``(film_id, rentals, paid)`` of every film after a batch; films never rented have 0 rentals."""
    found = _after(film.sparkSession, store, "totals", batch, TOTALS)
    return film.select("film_id").join(found, "film_id", "left").select("film_id", F.coalesce("rentals", F.lit(0)).alias("rentals"), "paid")
