"""Writing small hand-made tables with the declared schemas for tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.sources.tables import schema_of, table_path


def write_tables(spark: SparkSession, root: str, tables: dict[str, tuple[list[str], list[tuple]]]) -> str:
    """Write each ``name: (columns, rows)`` as ``<root>/<name>.parquet``; unnamed columns are NULL."""
    os.makedirs(root, exist_ok=True)
    for name, (columns, rows) in tables.items():
        schema = schema_of(name)
        given = [f for f in schema.fields if f.name in columns]
        ordered = sorted(given, key=lambda f: columns.index(f.name))
        df = spark.createDataFrame(rows, StructType(ordered))
        full = df.select(
            *[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        full.coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
    return root
