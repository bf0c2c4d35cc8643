"""Ranking and per-group totals against brute-force versions on small generated rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstat.operators.partitions import anti_join, semi_join, with_group_total
from reelstat.operators.ranking import dense_rank_desc, top_k, top_ranks


def _rows(seed, n=300):
    rnd = random.Random(seed)
    # Skewed keys (key 0 holds about a third of the rows), repeated values and NULLs.
    return [
        (i, 0 if rnd.random() < 0.33 else rnd.randint(1, 20), None if rnd.random() < 0.05 else rnd.randint(0, 12))
        for i in range(n)
    ]


def test_dense_rank_matches_a_global_window(spark):
    for seed in range(3):
        df = spark.createDataFrame(_rows(seed), "id long, k long, v long")
        got = {r.id: r.pos for r in dense_rank_desc(df, "v").collect()}
        expect = {
            r.id: r.pos
            for r in df.select("id", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("pos")).collect()
        }
        assert got == expect


def test_top_ranks_and_top_k(spark):
    df = spark.createDataFrame(_rows(7), "id long, k long, v long")
    rows = df.collect()
    values = sorted({r.v for r in rows if r.v is not None}, reverse=True)[:3]
    assert {r.id for r in top_ranks(df, "v", 3).collect()} == {r.id for r in rows if r.v in values}
    ranked = {r.id: r.pos for r in top_ranks(df, "v", 3, rank_col="pos").collect()}
    assert all(values.index(next(x.v for x in rows if x.id == i)) + 1 == p for i, p in ranked.items())
    best = [r.id for r in top_k(df.where("v is not null"), [F.col("v").desc(), F.col("id").asc()], 5).collect()]
    expect = [r.id for r in sorted((r for r in rows if r.v is not None), key=lambda r: (-r.v, r.id))[:5]]
    assert best == expect


def test_group_total_matches_window_including_null_keys(spark):
    rows = [(i, None if i % 17 == 0 else k, v) for i, k, v in _rows(3)]
    df = spark.createDataFrame(rows, "id long, k long, v long")
    got = {r.id: r.t for r in with_group_total(df, ["k"], F.sum("v"), "t").collect()}
    expect = {r.id: r.t for r in df.select("id", F.sum("v").over(Window.partitionBy("k")).alias("t")).collect()}
    assert got == expect


def test_semi_and_anti_join_partition_the_left_side(spark):
    left = spark.createDataFrame([(i,) for i in range(10)] + [(None,)], "k long")
    right = spark.createDataFrame([(1,), (1,), (3,), (None,), (42,)], "k long")
    inside = [r.k for r in semi_join(left, right, "k").collect()]
    outside = [r.k for r in anti_join(left, right, "k").collect()]
    assert sorted(inside) == [1, 3]
    assert sorted(outside, key=lambda x: (x is None, x)) == [0, 2, 4, 5, 6, 7, 8, 9, None]
