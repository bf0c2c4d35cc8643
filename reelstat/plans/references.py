"""Links between the rental tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.sources.tables import RentalTables

#: Each column that refers to another table: its table, its name, the table referred to and the key there.
REFERENCES = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("renter", "address_id", "address", "address_id"),
    ("address", "city_id", "city", "city_id"),
]


def broken_references(t: RentalTables) -> DataFrame:
    """``(from_table, from_column, missing_id, row_count)``: ids that the table referred to doesn't have.

    All keys and all references to them are stacked and counted by id in one aggregate, which
    Spark combines before the shuffle, so an id that very many rows hold is no burden.
    """
    keys = {(target, key): t.table(target).select(F.lit(target).alias("target"), F.col(key).alias("id"), F.lit(-1).alias("link")) for *_, target, key in REFERENCES}
    held = [t.table(table).select(F.lit(target).alias("target"), F.col(column).alias("id"), F.lit(link).alias("link")) for link, (table, column, target, _) in enumerate(REFERENCES)]
    stacked = reduce(DataFrame.union, [*keys.values(), *held]).where(F.col("id").isNotNull())
    counts = [F.count_if(F.col("link") == link).alias(f"n{link}") for link in range(len(REFERENCES))]
    missing = stacked.groupBy("target", "id").agg(F.count_if(F.col("link") == -1).alias("known"), *counts).where("known = 0")
    links = [
        F.struct(F.lit(table).alias("from_table"), F.lit(column).alias("from_column"), F.col(f"n{link}").alias("row_count"))
        for link, (table, column, *_) in enumerate(REFERENCES)
    ]
    found = missing.select(F.col("id").alias("missing_id"), F.explode(F.array(*links)).alias("link"))
    return found.where("link.row_count > 0").select("link.from_table", "link.from_column", "missing_id", "link.row_count")
