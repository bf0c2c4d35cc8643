"""Mixed sources against plain Poisson inversion. Documents are made up."""

import math
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstat.llm import mixing


def invert(rate, uniform):
    """The smallest number whose cumulative chance reaches ``uniform``."""
    number, chance = 0, math.exp(-rate)
    total = chance
    while total < uniform:
        number += 1
        chance *= rate / number
        total += chance
    return number


@pytest.mark.parametrize("rate", [0.01, 0.7, 3.0, 50.0])
def test_numbers_equal_plain_inversion(spark, rate):
    draws = spark.range(500).select(F.xxhash64("id").alias("draw"), F.lit(rate).alias("rate"))
    times = mixing.repetitions(F.col("rate"), mixing.cumulative_poisson(F.col("rate")), F.col("draw"))
    for row in draws.withColumn("times", times).collect():
        assert row.times == invert(rate, (row.draw % 2**52 + 0.5) / 2**52)


def test_a_small_source_in_a_large_corpus_is_drawn_quickly(spark):
    rate = F.col("rate")
    draws = spark.range(20).select(F.xxhash64("id").alias("draw"), F.lit(1_000_000.0).alias("rate"))
    draws = draws.withColumn("chances", mixing.cumulative_poisson(rate / mixing.parts(rate))).cache()
    draws.count()  # the chances are worked out once for each source
    begin = time.monotonic()
    times = [r.times for r in draws.select(mixing.repetitions(rate, F.col("chances"), F.col("draw")).alias("times")).collect()]
    assert time.monotonic() - begin < 20
    # The mean of 20 numbers strays from the rate by 224 (one standard deviation).
    assert abs(sum(times) / 20 - 1_000_000) < 1500 and 500 < max(times) - min(times) < 8000


def test_shares_follow_the_weights(spark):
    rows = [(i, f"text {i}", source) for i, source in enumerate(["large"] * 6000 + ["small"] * 30 + [None] * 600 + ["left out"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("rate", F.lit("kept"))
    weights = spark.createDataFrame([("large", 2.0), ("small", 1.0), (None, 1.0), ("absent", 5.0), ("left out", 0.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == docs.columns
    found = Counter(r.source for r in mixed.collect())
    assert set(found) == {"large", "small", None}
    for source, share in (("large", 0.5), ("small", 0.25), (None, 0.25)):
        assert abs(found[source] - share * len(rows)) < 0.25 * share * len(rows)
    assert mixing.mix(docs, weights).exceptAll(mixed).isEmpty()


def test_repeated_and_empty_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 3 + [(None, None, None), (2, "", "x")], "doc_id long, text string, source string")
    found = Counter(tuple(r) for r in mixing.mix(docs, size=20.0).collect())
    assert set(found) == {(1, "a", "x"), (None, None, None), (2, "", "x")} and found[1, "a", "x"] % 3 == 0
    assert mixing.mix(docs.limit(0)).isEmpty()
