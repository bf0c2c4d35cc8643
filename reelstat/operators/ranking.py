"""Ranking without a single-partition window.

``dense_rank().over(Window.orderBy(...))`` with no partition moves every row into one
task. These operators rank over the *distinct values* of the measure instead. If a
set of counts sums to N, it holds at most sqrt(2N) distinct values, so the ranked
table stays small however large the data grows; rows then pick up their rank with
an equi-join on the value. Top-k uses ``orderBy(...).limit(k)``, which Spark plans
as a per-partition top-k followed by a merge of k rows per partition.

The ranked input is used twice (for its distinct values and for the join back).
When it ends in an aggregate, as the reports' counts do, the final adaptive plan
reuses that aggregate's shuffle (``ReusedExchange``), so the facts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "pos") -> DataFrame:
    """Add the dense rank of ``value`` in descending order (largest is 1, no gaps).

    NULL values rank after every number, as in a descending sort with nulls last.
    """
    distinct_values = df.select(F.col(value).alias("_ranked_value")).distinct()
    ranked = distinct_values.select(
        "_ranked_value",
        F.dense_rank().over(Window.orderBy(F.col("_ranked_value").desc_nulls_last())).alias(rank_col),
    )
    joined = df.join(ranked, F.col(value).eqNullSafe(F.col("_ranked_value")), "inner")
    return joined.drop("_ranked_value")


def top_distinct_values(df: DataFrame, value: str, n: int) -> DataFrame:
    """The ``n`` largest distinct non-NULL values of a column, with their dense rank."""
    if n < 1:
        raise ValueError("n must be at least 1")
    top = (
        df.where(F.col(value).isNotNull())
        .select(value)
        .distinct()
        .orderBy(F.col(value).desc())
        .limit(n)
    )
    return top.select(value, F.dense_rank().over(Window.orderBy(F.col(value).desc())).alias("pos"))


def top_ranks(df: DataFrame, value: str, n: int, rank_col: str | None = None) -> DataFrame:
    """Every row whose ``value`` is among the ``n`` largest distinct values; ties kept.

    With ``rank_col`` the dense rank is attached as that column.
    """
    top = top_distinct_values(df, value, n)
    if rank_col is None:
        return df.join(top.select(value), value, "left_semi")
    return df.join(top.withColumnRenamed("pos", rank_col), value, "inner")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (include a key so ties are decided)."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)
