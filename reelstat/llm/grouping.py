"""Groups of rows inside tasks, and connected components across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.storage import written


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with the same key, from batches sorted by it.

    One task walks through many small groups this way without a call for each.
    """
    held: list[dict[str, np.ndarray]] = []

    def joined() -> dict[str, np.ndarray]:
        return held[0] if len(held) == 1 else {c: np.concatenate([part[c] for part in held]) for c in held[0]}

    for batch in batches:
        columns = {c: batch[c].to_numpy() for c in batch}
        keys = columns[key]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[-1][key][0] != keys[a]:
                yield joined()
                held.clear()
            held.append({c: values[a:b] for c, values in columns.items()})
    if held:
        yield joined()


class Clusters:
    """Union-find over the rows of one group."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        """The cluster that row ``i`` is in, named for its first row."""
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        """Put the clusters of two rows together."""
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def components(links: DataFrame, name: str) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate
    until every component is a star around its smallest node; each step only needs every
    node's smallest neighbour, so no neighbourhood is ever gathered in one place.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(nearest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(moved.union(nearest.select("a", "m")).distinct(), name)
        # A star: no centre has a centre of its own, and nobody has two.
        if links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
