"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring whole numbers that are counted together to find where a quantile lies.
RANGE = 1000


def group_quantiles(counts: DataFrame, group: str, value: str, quantiles: dict[str, int]) -> DataFrame:
    """``group``, ``n`` and, under each given name, the value that so many percent don't exceed.

    ``counts`` says how often each whole number ``value`` occurs in a group, as ``n``; one
    number may have several rows. A quantile is the smallest value that at least its share of
    the group's values are not larger than. Values are first counted by ranges; only the
    ranges that hold a quantile are then searched, so no group is ever sorted as a whole. A
    NULL group is a group of its own.
    """
    counts = counts.groupBy(group, value).agg(F.sum("n").alias("n"))
    part = F.floor(F.col(value) / F.lit(RANGE))
    ranges = counts.groupBy(group, part.alias("range")).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(group)
    ranges = ranges.select(
        group,
        "range",
        F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(whole.orderBy("range")).alias("until"),
    )

    def reached(count: str, percent: int):
        return F.col(count) * 100 >= F.col("total") * percent

    holds = [~reached("before", percent) & reached("until", percent) for percent in quantiles.values()]
    held = ranges.where(F.exists(F.array(*holds), lambda h: h)).select(F.col(group).alias("of"), "range", "total", "before")
    inside = counts.join(held, F.col(group).eqNullSafe(F.col("of")) & (part == F.col("range")))
    so_far = F.sum("n").over(Window.partitionBy(group, "range").orderBy(value)) + F.col("before")
    found = inside.select(group, value, "total", so_far.alias("so_far"))
    return found.groupBy(group).agg(
        F.max("total").alias("n"), *[F.min(F.when(reached("so_far", percent), F.col(value))).alias(name) for name, percent in quantiles.items()]
    )
