"""Ranked search against scores of every document. Texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelstat.llm import ranked_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def ranked(docs, query, k):
    """The best documents, after scoring all of them."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    sizes = [c.total() for _, c in counted if c]
    n, words = len(sizes), sum(sizes)
    scores = []
    for doc, held in counted:
        score = 0
        for term in set(terms(query)) & set(held):
            df = sum(term in c for _, c in counted)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 20 * (50 + 50 * held.total() * n // words)))
        if score:
            scores.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("leaf", [1, 5, 128])
def test_intervals_hold_the_best_scores(leaf):
    random = np.random.default_rng(leaf)
    held = random.random((20, 300)) < random.random((20, 1))
    term, doc = np.nonzero(held)
    impact = random.integers(0, 30, len(term))
    index = ranked_search.Index(term, doc, impact, 20, 300)
    for _ in range(50):
        query = random.choice(20, random.integers(1, 9), replace=False)
        scores = np.zeros(300, np.int64)
        np.add.at(scores, doc[np.isin(term, query)], impact[np.isin(term, query)])
        found, own = index.search(query, 10, leaf=leaf)
        least = max(1, np.sort(scores)[-10])
        assert sorted(found) == np.flatnonzero(scores >= least).tolist() and (scores[found] == own).all()


def test_ranks_equal_those_of_all_scores(spark):
    rng = random.Random(4)
    words = [w + s for w in ("Ära", "the", "film", "Été", "x2", "don't", "a_b") for s in ("", "s", "ing")]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(25))) for _ in range(150)]
    docs = [*enumerate(texts), *((200 + i, texts[i % 3]) for i in range(60)), (300, None), (301, " -- "), (302, "film " * 4000)]
    queries = [(i, " ".join(rng.sample(words, rng.randrange(1, 9)))) for i in range(12)] + [(20, None), (21, "?!"), (22, "unseen")]
    rows = spark.createDataFrame(rng.sample(docs, len(docs)), "doc_id long, text string").repartition(3)
    result = ranked_search.search(rows, spark.createDataFrame(queries, "item_id long, text string"), k=10).collect()
    for query, text in queries:
        assert sorted((r["rank"], r["doc_id"], r["score"]) for r in result if r["item_id"] == query) == ranked(docs, text, 10)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(2, "same", 1), (2, "same", 1), (None, "same other", 2), (5, None, None)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([("q", "same"), ("q", "same"), ("q", "other"), (None, "same")], "item_id string, text string")
    found = sorted(((r["item_id"] or "", r["rank"], r["doc_id"] or 0) for r in ranked_search.search(docs, queries).collect()))
    assert found == [("", 1, 2), ("", 2, 2), ("", 3, 0), ("q", 1, 0), ("q", 1, 2), ("q", 2, 2), ("q", 3, 0)]
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
