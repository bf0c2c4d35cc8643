"""Quality classifier by importance resampling.

Two generative models over hashed n-grams, one of wanted text and one of the whole corpus,
give each document the log ratio of its probabilities. Gumbel noise on that weight and a
top-k choice draw a sample without replacement in proportion to the weights.

The n-grams are words and pairs of words, and pairs of word shapes (how a word begins and
ends, and whether it repeats the word before). Words tell what a text says; shapes are few,
so they also speak for words that the labelled text doesn't have.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.shingles import chunks, rolled, words_of
from reelstat.session import cut_lineage

LOG = logging.getLogger(__name__)

#: Hashed bins of words, and as many of word pairs; those of shapes follow.
WORD_BINS = 1 << 18
SHAPE_BINS = 1 << 16
BUCKETS = 2 * WORD_BINS + SHAPE_BINS
#: Labelled documents that the wanted model and the cut are fitted on, at most.
LABELLED_SAMPLE = 20_000
#: Times that each n-gram counts as seen in wanted text just as often as in the corpus.
PRIOR = 5.0
#: Of five labelled documents, three fit the model, one the cut, and one tests both.
FIT, CUT, TEST = (0, 1, 2), 3, 4

_KIND = np.full(256, 4, np.uint8)  # marks and symbols
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[0x80:] = 3
#: Last characters of words: letters and digits by kind, each mark as itself.
_LAST = np.where(_KIND < 4, _KIND, np.arange(256)).astype(np.uint64)


def _ngrams(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's bins of words, of pairs of words and of pairs of word shapes."""
    for _, held in chunks(texts):
        w = words_of(held)
        last = w.ends - 1
        kinds = [_KIND[w.data[np.clip(i, w.starts, last)]].astype(np.uint64) for i in (w.starts, w.starts + 1, last - 1)]
        same = np.append(np.zeros(1, bool), w.hashes[1:] == w.hashes[:-1])[: len(w.hashes)]
        shapes = _LAST[w.data[last]]
        for part in (*kinds, same.astype(np.uint64)):
            shapes = shapes * np.uint64(5) + part
        for a, b in zip(w.at[:-1], w.at[1:], strict=True):
            own = w.hashes[a:b]
            grams = own % np.uint64(WORD_BINS), rolled(own, 2) % np.uint64(WORD_BINS), rolled(shapes[a:b], 2) % np.uint64(SHAPE_BINS)
            yield np.concatenate([g.astype(np.int64) + k * WORD_BINS for k, g in enumerate(grams)])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    corpus, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        grams = list(_ngrams(batch["text"].tolist()))
        for total, counted in ((corpus, grams), (wanted, [g for g, w in zip(grams, batch["wanted"], strict=True) if w])):
            if counted:
                total += np.bincount(np.concatenate(counted), minlength=BUCKETS)
    full = np.flatnonzero(corpus)
    yield pd.DataFrame({"bucket": full, "corpus": corpus[full], "wanted": wanted[full]})


def fit(docs: DataFrame, sample: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray | None:
    """Log ratio of wanted to corpus probability by n-gram bucket; None without wanted text.

    The corpus model counts every document; ``sample`` (``label_id``, ``good``, at most
    ``LABELLED_SAMPLE`` rows) says which ones the wanted model counts as well.
    """
    good = F.broadcast(sample.where("good").select("label_id", F.lit(True).alias("wanted")))
    rows = docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text")).join(good, "label_id", "left")
    counts = (
        rows.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
        .mapInPandas(_count, "bucket long, corpus long, wanted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("wanted").alias("wanted"))
        .toArrow()  # at most BUCKETS rows, as three plain arrays
    )
    bucket, corpus, good_text = (column.to_numpy() for column in counts.columns)
    if not good_text.sum():
        return None
    expected, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    expected[bucket] = corpus * (good_text.sum() / corpus.sum())
    wanted[bucket] = good_text
    return np.log((wanted + PRIOR) / (expected + PRIOR))


def weigh(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``log_weight``: how much likelier the wanted model makes the whole text."""

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([ratios[grams].sum() for grams in _ngrams(texts.tolist())], dtype="float64")

    return docs.withColumn("log_weight", log_weight(F.col(text)))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that tells good from bad best, each class counting the same."""
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    right = np.append(0, np.cumsum(~good)) / (~good).sum() + np.append(good.sum(), good.sum() - np.cumsum(good)) / good.sum()
    right[1:-1][weights[1:] == weights[:-1]] = -1  # equal weights stay together
    at = int(np.argmax(right))
    return -np.inf if at == 0 else np.inf if at == len(weights) else float((weights[at - 1] + weights[at]) / 2)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, by counting in ever narrower ranges.

    Only 1000 counts reach the driver in a round, however many rows there are.
    """
    low, high, above = *values.agg(F.min(column), F.max(column)).first(), 0
    while low < high:
        step = (high - low) / 1000
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        inside = values.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
        for row in sorted(inside.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            if above + row["n"] >= k:
                break
            above += row["n"]
        low, high = row["low"], row["high"]
    return low


def resample(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 17,
) -> DataFrame:
    """The documents drawn by Gumbel top-k on their importance weights.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) tells wanted text; at most
    ``LABELLED_SAMPLE`` of its rows, chosen by hash, are used. The sample is as large as the
    number of documents whose weight lies above the cut that best separates labelled ones
    that the model was not fitted on. The accuracy on others that served neither is logged. Returned are all columns of ``docs`` in a struct ``doc``, with ``log_weight`` and
    ``sampling_key``. Without labels that match a document every document stays. Null and
    empty texts weigh 0; repeated rows get the same key and stay or go together.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.groupBy(F.col("doc_id").alias("label_id")).agg((F.min("quality") > 0).alias("good"))
    sample = cut_lineage(known.orderBy(F.xxhash64("label_id", F.lit(seed)), "label_id").limit(LABELLED_SAMPLE))
    turn = F.row_number().over(Window.partitionBy("good").orderBy(F.xxhash64("label_id", F.lit(seed)), "label_id"))
    sample = cut_lineage(sample.withColumn("part", (turn - 1) % 5))
    ratios = fit(docs, sample.where(F.col("part").isin(*FIT)), doc_id, text)
    packed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("label_id"), F.col(text).alias("text"))
    if ratios is None:
        return packed.select("doc", F.lit(0.0).alias("log_weight"), F.lit(0.0).alias("sampling_key"))
    uniform = (F.pmod(F.xxhash64("label_id", "text", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    scored = weigh(packed, ratios).withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))
    weights = cut_lineage(scored.select("label_id", "log_weight", "sampling_key"))
    judged = weights.join(F.broadcast(sample), "label_id").groupBy("label_id", "good", "part").agg(F.min("log_weight").alias("w")).toPandas()
    unseen = judged[judged["part"] == CUT]
    if unseen["good"].nunique() < 2:  # too few labels to spare
        unseen = judged
    cut = best_cut(unseen["w"].to_numpy(), unseen["good"].to_numpy(bool))
    test = judged[judged["part"] == TEST]
    right = (test["w"] >= cut) == test["good"]
    LOG.info("held-out accuracy: good %s, bad %s", *(f"{right[test['good'] == c].sum()} of {(test['good'] == c).sum()}" for c in (True, False)))
    k = weights.where(F.col("log_weight") >= cut).count()
    lowest = kth_largest(weights, "sampling_key", k) if k else float("inf")
    return scored.where(F.col("sampling_key") >= lowest).select("doc", "log_weight", "sampling_key")
