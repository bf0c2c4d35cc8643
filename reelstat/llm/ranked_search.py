"""Ranked search: the documents that match each query best.

Every posting, a document under one of its terms, adds an impact to the document's score.
A posting list has a sparse table that tells its greatest impact between any two documents,
so the sum over a query's terms bounds the score of every document in an interval. Intervals
are searched from the highest bound down and split at the document with the greatest impact,
until no bound reaches the scores found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import written

#: Queries are searched together until their texts have about so many characters.
QUERY_CHARS = 1 << 22
#: Postings that a task indexes at a time, which bounds its memory.
POSTINGS = 1 << 20
#: Intervals of so few documents are scored instead of split.
LEAF = 128
#: Intervals split in one step, those of the highest bounds.
WIDTH = 64

_TERM = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with ``A-Z`` as ``a-z``."""
    return (text or "").encode().translate(_TERM).split()


class Index:
    """Posting lists of some documents, each with a sparse table of its greatest impacts."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int) -> None:
        order = np.lexsort((doc, term))
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        self.keys = term[order] * docs + self.doc
        self.at = np.searchsorted(self.keys, np.arange(terms + 1) * docs)
        levels = int(np.diff(self.at).max(initial=1)).bit_length()
        #: ``peak[k, i]`` is the place of the greatest impact among the 2**k postings from ``i``.
        self.peak = np.tile(np.arange(len(doc), dtype=np.int32), (levels, 1))
        for k in range(1, levels):
            left, right = self.peak[k - 1, : -(1 << (k - 1))], self.peak[k - 1, 1 << (k - 1) :]
            self.peak[k, : len(left)] = np.where(self.impact[right] > self.impact[left], right, left)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest impact of the postings from ``low`` to before ``high``, and its place."""
        full = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        low, high = np.where(full, low, 0), np.where(full, high - (1 << level), 0)
        left, right = self.peak[level, low], self.peak[level, high]
        place = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(full, self.impact[place], 0), place

    def search(self, query: np.ndarray, k: int, floor: int = 1, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the ``k`` best ones, ties included, of at least ``floor``."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        query = query[self.at[query + 1] > self.at[query]]
        low, high = self.at[query][None, :], self.at[query + 1][None, :]
        first, last = np.zeros(1, np.int64), np.full(1, self.docs)
        waiting: tuple[np.ndarray, ...] = ()
        while len(query):
            impacts, places = self.greatest(low, high)
            middle = self.doc[places[np.arange(len(low)), impacts.argmax(1)]]
            new = impacts.sum(1), middle, first, last, low, high
            waiting = tuple(map(np.concatenate, zip(waiting, new, strict=True))) if waiting else new
            waiting = tuple(c[waiting[0] >= floor] for c in waiting)
            if not len(waiting[0]):
                break
            best = np.argsort(-waiting[0], kind="stable")
            _, middle, first, last, low, high = (c[best[:WIDTH]] for c in waiting)
            waiting = tuple(c[best[WIDTH:]] for c in waiting)

            small = last - first <= leaf
            found.append(self._score(low[small], high[small]))
            middle, first, last, low, high = (c[~small] for c in (middle, first, last, low, high))
            cut = np.searchsorted(self.keys, query * self.docs + middle[:, None])
            held = (cut < high) & (self.doc[np.minimum(cut, len(self.doc) - 1)] == middle[:, None])
            found.append((middle, np.where(held, self.impact[np.minimum(cut, len(self.doc) - 1)], 0).sum(1)))
            low, high = np.concatenate((low, cut + held)), np.concatenate((cut, high))
            first, last = np.concatenate((first, middle + 1)), np.concatenate((middle, last))

            docs, scores = map(np.concatenate, zip(*found, strict=True))
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            found = [(docs[scores >= floor], scores[scores >= floor])]
        return found[0]

    def _score(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All documents in the given ranges of postings, with their scores."""
        sizes = (high - low).ravel()
        places = np.repeat(low.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        docs, number = np.unique(self.doc[places], return_inverse=True)
        return docs, np.bincount(number, self.impact[places], len(docs)).astype(np.int64)


def _weights(frequencies: list[tuple[int, int]], documents: int, terms: int) -> np.ndarray:
    """A thousand times the log of how rare each term is, rounded down."""
    held = np.zeros(terms, np.int64)
    for term, number in frequencies:
        held[term] = number
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


def _best(queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that finds each query's ``k`` best documents among those of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros(0, np.int64)] * len(queries)  # each query's best scores so far, in order

        def among(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            docs = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
            size, sizes = docs["n"].to_numpy(), pc.list_value_length(docs["terms"]).to_numpy()
            term, count = (pc.list_flatten(docs[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(size)), sizes)
            length = 50 + 50 * size * documents // words
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
            index = Index(term, doc, impact, len(weights), len(size))
            for number, query in enumerate(queries):
                floor = int(known[number][0]) if len(known[number]) == k else 1
                found, scores = index.search(query, k, floor)
                best = np.lexsort((found, -scores))[:k]
                if len(best):
                    known[number] = np.sort(np.concatenate((known[number], scores[best])))[-k:]
                    ids = docs["doc_id"].take(pa.array(found[best])).combine_chunks()
                    columns = [pa.array(np.full(len(best), number, np.int32)), ids, pa.array(scores[best])]
                    yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

        held: list[pa.RecordBatch] = []
        postings = 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= POSTINGS:
                yield from among(held)
                held, postings = [], 0
        if postings:
            yield from among(held)

    return search


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (a place in ``texts``), ``rank``, ``doc_id`` and ``score`` of each query's best documents."""
    numbers: dict[bytes, int] = {}
    queries = [np.array(sorted({numbers.setdefault(t, len(numbers)) for t in terms_of(text)}), np.int64) for text in texts]

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            terms = terms_of(text)
            held = Counter(map(numbers.get, terms))
            held.pop(None, None)
            rows.append((len(terms), list(held), list(held.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    counted = written(docs.select("doc_id", count("text").alias("found")).select("doc_id", "found.*"), "counted-terms")
    documents, words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    frequencies = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # the queries' terms only
    search = _best(queries, _weights(frequencies, documents, len(numbers)), documents, words, k)
    found = counted.mapInArrow(search, f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    # First the best of many shares, so that no task gets all that the others found.
    for share in ([F.pmod(F.xxhash64("doc_id"), F.lit(64))], []):
        order = Window.partitionBy("query", *share).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found


def search(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each query, of all that score above 0.

    One row per query and document: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.
    Equal scores rank by ascending ``doc_id``. A score sums, over the query's distinct terms,
    how rare a term is times how much of the document it makes up, in whole numbers. Null
    texts have no terms, and queries without terms no rows. A query that is repeated with its
    text counts once; one id with several texts gives a ranking for each.

    Queries reach the tasks in blocks of about ``QUERY_CHARS`` characters, and each block
    reads all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    blocks = 1 + (queries.agg(F.sum(F.char_length("text"))).first()[0] or 0) // QUERY_CHARS
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        ids = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(rows)], f"query int, {query_id} {queries.schema['id'].dataType.simpleString()}")
        ranked = _search_block(docs, [row["text"] for row in rows], k)
        found.append(ranked.join(F.broadcast(ids), "query").select(query_id, "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
