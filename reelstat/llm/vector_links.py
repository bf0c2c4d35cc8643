"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, projected on random normal (2-stable) directions and
quantised; vectors that share all quanta of a table meet in a bucket, where their cosine is
computed exactly. Equal vectors are hashed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouping import components, groups
from reelstat.llm.shingles import mix
from reelstat.llm.storage import written

#: Two vectors of cosine 0.9 share a bucket of some table with probability 0.98, those of
#: cosine 0.95 all but surely; unrelated ones share one with probability 0.007.
TABLES = 40
PROJECTIONS = 12
QUANTUM = 2.0
#: Larger buckets are compared in blocks of about so many vectors, in separate tasks.
BLOCK = 1000


@lru_cache(maxsize=8)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.standard_normal((size, TABLES * PROJECTIONS)), random.uniform(0, QUANTUM, TABLES * PROJECTIONS)


def _buckets(unit: np.ndarray) -> np.ndarray:
    """The bucket of each row's vector in every table."""
    directions, shifts = _projections(unit.shape[1])
    quanta = np.floor((unit @ directions + shifts) / QUANTUM).astype(np.int64).view(np.uint64)
    quanta = quanta.reshape(len(unit), TABLES, PROJECTIONS)
    hashes = np.full((len(unit), TABLES), unit.shape[1], np.uint64)
    for k in range(PROJECTIONS):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + quanta[:, :, k])
    return hashes.view(np.int64)


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length one in double precision, or None if it has no direction."""
    if vector is None or not len(vector):
        return None
    vector = np.array(vector, np.float64)  # a null component becomes NaN
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector /= np.abs(vector).max()  # so that squares neither overflow nor vanish
    return vector / np.sqrt((vector * vector).sum())


def _prepare(vectors: pd.Series) -> pd.DataFrame:
    units = [_unit(v) for v in vectors]
    out = pd.DataFrame({"key": None, "unit": None, "buckets": None}, index=range(len(units)), dtype=object)
    for size in {len(u) for u in units if u is not None}:
        rows = [i for i, u in enumerate(units) if u is not None and len(u) == size]
        for i, buckets in zip(rows, _buckets(np.stack([units[i] for i in rows])), strict=True):
            out.at[i, "key"] = hashlib.md5(units[i].tobytes()).hexdigest()
            out.at[i, "unit"], out.at[i, "buckets"] = units[i], buckets
    return out


def _compare(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Per vector and block: linked vectors not met in an earlier table, and its cluster there."""
    for rows in groups(batches, "block"):
        units, buckets = np.stack(rows["unit"]), np.stack(rows["buckets"])
        linked = units @ units.T >= least
        if rows["low"][0] != rows["high"][0]:  # two different blocks: only pairs across
            linked &= rows["part"][:, None] != rows["part"][None, :]
        np.fill_diagonal(linked, False)
        near = np.flatnonzero(linked.any(1))
        if not len(near):
            continue
        linked = linked[np.ix_(near, near)]
        label = np.arange(len(near))
        while True:
            lower = np.minimum(label, np.where(linked, label, len(near)).min(1))
            if (lower == label).all():
                break
            label = lower
        a, b = np.nonzero(np.triu(linked))
        for table in range(rows["table"][0]):
            new = buckets[near[a], table] != buckets[near[b], table]
            a, b = a[new], b[new]
        copies = rows["copies"][near]
        found = np.bincount(a, copies[b], len(near)) + np.bincount(b, copies[a], len(near))
        keys = rows["key"][near]
        yield pd.DataFrame({"key": keys, "links": found.astype(np.int64), "other": keys[label]})


def link(vectors: DataFrame, vector_id: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of cosine ``least`` or more that were found,
    ``component_id`` is the smallest id reachable by links, and a vector is ``kept`` if that
    is its own. Null, empty and zero vectors and those with a null or non-finite component
    link with nothing, nor do vectors of different lengths. Rows that repeat an id count as
    different vectors.
    """
    prepare = F.pandas_udf(_prepare, "key string, unit array<double>, buckets array<long>")
    rows = vectors.select(F.col(vector_id).alias("vec_id"), prepare(F.col(embedding).cast("array<double>")).alias("p"))
    rows = written(rows.select("vec_id", "p.*"), "vectors")
    known = rows.where("key is not null")
    copies = known.groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = written(known.select("key", "unit", "buckets").dropDuplicates(["key"]).join(copies, "key"), "distinct-vectors")

    places = distinct.select("key", F.posexplode("buckets").alias("table", "bucket"))
    shared = places.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    met = (
        places.join(shared, ["table", "bucket"])
        .withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("key", "table", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "bucket")
        .withColumn("block", F.xxhash64("table", "bucket", "low", "high"))
        .join(distinct.drop("first_id"), "key")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    found = written(met.mapInPandas(lambda batches: _compare(batches, least), "key string, links long, other string"), "vector-links")

    reach = components(found.select(F.col("key").alias("a"), F.col("other").alias("b")), "vector-components")
    reach = reach.withColumnRenamed("node", "key").join(distinct.select("key", "first_id"), "key")
    smallest = reach.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reach = reach.join(smallest, "component").select("key", "component_id")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    by_key = copies.join(links, "key", "left").join(reach, "key", "left")
    by_key = by_key.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "first_id").alias("c"))
    # Read back from files, it leaves Spark free to split a vector with very many copies.
    by_key = written(by_key, "links-by-vector")
    return (
        rows.select("vec_id", "key")
        .join(by_key, "key", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
