"""Reading a rental table from a relational database in parallel key-range slices.

Spark splits ``[lower, upper]`` of a numeric key into ``num_partitions`` strides and
issues one ``SELECT ... WHERE key >= a AND key < b`` per task, so executors read
the table in parallel instead of one connection pulling it whole. The bounds are
found with one ``MIN``/``MAX`` query evaluated by the database; rows outside them
still land in the first or last slice, so nothing is lost if the table grows
between the two queries. The result is cast to the table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import schema_of

# The key each rental table is sliced on.
SLICE_KEYS = {
    "film": "film_id",
    "category": "category_id",
    "actor": "actor_id",
    "inventory": "inventory_id",
    "rental": "rental_id",
    "payment": "payment_id",
    "renter": "customer_id",
    "address": "address_id",
    "city": "city_id",
    "film_actor": "film_id",
    "film_category": "film_id",
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """``(min, max)`` of the key, computed by the database.

    Read by position: databases differ in the case they give unquoted aliases.
    """
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (int(row[0]), int(row[1])) if row and row[0] is not None else (0, 0)


def read_slices(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    key: str | None = None,
    db_table: str | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` parallel slices of its key range.

    ``db_table`` names the table in the database when it differs (for example a
    schema-qualified name); ``properties`` carries ``user``, ``password``,
    ``driver`` and ``fetchsize``.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", "10000")
    key = key or SLICE_KEYS[table]
    source = db_table or table
    lo, hi = key_bounds(spark, url, source, key, props)
    raw = spark.read.jdbc(
        url, source, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=max(1, num_partitions), properties=props
    )
    columns = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            (F.col(columns[f.name.lower()]) if f.name.lower() in columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema_of(table).fields
        ]
    )
