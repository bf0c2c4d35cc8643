"""Mixing sources to target weights by Poisson replication.

Every document appears a Poisson-distributed number of times whose mean is the repetition
rate that its source needs to reach its share. The number comes from inverting the
distribution at a hash of the document, so a repeated or recovered task draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of rates of so many sources is small enough to broadcast; beyond, it is joined by shuffles.
BROADCAST_SOURCES = 20_000
#: Larger rates are drawn as the sum of several smaller ones.
LARGEST_RATE = 256


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", size: float = 1.0) -> DataFrame:
    """Mean repetitions of each source's documents (``source_key``, ``rate``).

    ``weights`` (``source``, ``weight``) gives each source's part of the mix; without it all
    sources count the same, and a source that it leaves out gets none. The mix has ``size``
    times as many documents as ``docs`` on average. A null source is a source of its own.
    """
    counts = docs.groupBy(F.col(source).cast("string").alias("source_key")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.lit(1.0))
    else:
        known = weights.groupBy(F.col("source").cast("string").alias("name")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = counts.join(known, F.col("source_key").eqNullSafe(F.col("name"))).where(F.col("weight") > 0).drop("name")
    docs_all = counts.agg(F.sum("n")).first()[0] or 0
    weights_all = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return weighted.select("source_key", (F.lit(size * docs_all / weights_all) * F.col("weight") / F.col("n")).alias("rate"))


def cumulative_poisson(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until what is left is negligible, as an array.

    Each term is its logarithm's exponential, so large rates don't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    log_terms = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(k.alias("k"), F.log(F.greatest(k, F.lit(1))).alias("log_k")))
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("all"))

    def add(so_far: Column, term: Column) -> Column:
        factorial = so_far["log_factorial"] + term["log_k"]
        total = so_far["total"] + F.exp(term["k"] * F.log(rate) - rate - factorial)
        return F.struct(factorial.alias("log_factorial"), total.alias("total"), F.concat(so_far["all"], F.array(total)).alias("all"))

    return F.aggregate(log_terms, start, add, lambda x: x["all"])


def repetitions(rate: Column, chances: Column, draw: Column) -> Column:
    """How often a document appears, from its hash ``draw``.

    A Poisson number is the sum of independent ones whose means add up to its own, so a large
    rate is drawn in parts of at most ``LARGEST_RATE``. ``chances`` are those of one part.
    """

    def one(hashed: Column) -> Column:
        uniform = (F.pmod(hashed, F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.size(F.filter(chances, lambda p: p < uniform))

    several = F.aggregate(F.sequence(F.lit(1), parts(rate)), F.lit(0), lambda total, part: total + one(F.xxhash64(draw, part)))
    return F.when(rate <= LARGEST_RATE, one(draw)).otherwise(several)


def parts(rate: Column) -> Column:
    """In how many equal parts a rate is drawn."""
    return F.greatest(F.ceil(rate / LARGEST_RATE), F.lit(1)).cast("int")


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: float = 1.0,
    seed: int = 29,
) -> DataFrame:
    """The mixed corpus in random order, with the columns of ``docs``.

    Copies of a document are equal rows; repeated input rows repeat equally often. A source
    without documents adds nothing. For ``weights`` and ``size`` see ``repetition_rates``.
    """
    rates = repetition_rates(docs, weights, source, size).withColumn("chances", cumulative_poisson(F.col("rate") / parts(F.col("rate"))))
    # Counted no further than needed to tell whether the table may be broadcast.
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    identity = F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("source_key"), identity.alias("draw"))
    rates = rates.withColumnRenamed("source_key", "rated")
    joined = rows.join(F.broadcast(rates) if few else rates, F.col("source_key").eqNullSafe(F.col("rated")))
    times = repetitions(F.col("rate"), F.col("chances"), F.col("draw"))
    copies = joined.withColumn("times", times).where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    # A uniform key spreads every source over all partitions, whatever its size.
    return copies.select("doc", F.xxhash64("draw", "copy").alias("place")).repartition("place").sortWithinPartitions("place").select("doc.*")
