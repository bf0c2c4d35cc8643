"""Per-group totals attached to every row, and joins that tolerate hot keys.

``F.sum(x).over(Window.partitionBy(key))`` sorts every row of a key inside one task,
so a key holding a third of the data stalls the job. ``with_group_total`` computes
the same column as a two-phase aggregate (partially combined before the shuffle)
joined back on the key: the aggregate side has one row per key and adaptive
execution broadcasts it or splits the hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_total(df: DataFrame, keys: list[str], total: Column, name: str) -> DataFrame:
    """Attach ``total`` (an aggregate expression) computed per ``keys`` to every row.

    NULL keys form their own group, as in a window partition.
    """
    renamed = {k: f"_grp_{k}" for k in keys}
    totals = df.groupBy(*keys).agg(total.alias(name))
    totals = totals.select(*[F.col(k).alias(renamed[k]) for k in keys], name)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(renamed[k]))
        cond = c if cond is None else (cond & c)
    return df.join(totals, cond, "inner").drop(*renamed.values())


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of ``key``, de-duplicated before the shuffle.

    Semi and anti joins against a fact table only need its keys; reducing them first
    keeps a hot key from landing whole in one join task.
    """
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs in ``right``; each left row at most once."""
    return left.join(distinct_keys(right, key), key, "left_semi")


def left_join_in_two(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """A left outer join as the inner join plus the rows of ``left`` without a match.

    Adaptive execution can split a hot key on either side of an inner join, but not on the
    right side of an outer one.
    """
    return left.join(right, key).unionByName(anti_join(left, right, key), allowMissingColumns=True)


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs nowhere in ``right``.

    NULL keys never match, so a left row with a NULL key is kept.
    """
    return left.join(distinct_keys(right, key), key, "left_anti")
