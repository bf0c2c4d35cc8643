"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import fresh_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later work starts from the files, so a lost executor never recomputes the plan, reads
    only the columns it needs, and knows the table's size when it plans joins.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_texts_in_small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most ``rows`` rows to Python at a time in this session.

    Whole texts are long: batches of Spark's usual 10,000 rows need much memory on both
    sides, and the JVM then spends as much processor time waiting as Python spends working.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
