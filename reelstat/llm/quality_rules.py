"""Rule-based quality verdicts: text statistics and divergence from a language's usual text.

Each document's histogram of character classes and of common words is compared with that
of its language over the whole corpus by the Jensen-Shannon distance. Text in capitals,
tables, symbol noise or word salad lies far from its language even where simple counts
look normal. Short documents have histograms too coarse to judge, so they are exempt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.shingles import chunks, rolled, words_of
from reelstat.llm.storage import written

#: Common words are counted in hashed bins, so that a language's reference has a fixed size.
WORD_BINS = 8192
COMMON_BINS = 64

_CLASSES = 7  # lower case, upper case, digits, stops, other marks, symbols, other letters
_SYMBOL = 5
_CLASS = np.full(256, 4, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[list(b".,;:")] = 3
_CLASS[list(b"#*$%&|<>")] = _SYMBOL
_CLASS[0xC0:] = 6
_CLASS[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = _CLASSES  # white space, later bytes: not counted


def _profiles(texts: list[str | None]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Each text with its characters by class and its words' hashes."""
    for _, held in chunks(texts):
        words = words_of(held, fold=False)
        owner = np.repeat(np.arange(len(held)), [len(t) + 1 for t in held])
        classes = np.bincount(owner * (_CLASSES + 1) + _CLASS[words.data], minlength=len(held) * (_CLASSES + 1))
        for i, by_class in enumerate(classes.reshape(-1, _CLASSES + 1)[:, :_CLASSES]):
            yield held[i], by_class, words.hashes[words.at[i] : words.at[i + 1]]


def _bins(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(WORD_BINS)).astype(np.int64)


def _language_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts by language and bin; bins beyond ``WORD_BINS`` are character classes."""
    held: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pd.DataFrame]:
        for language, counts in held.items():
            full = np.flatnonzero(counts)
            yield pd.DataFrame({"language": language, "bin": full, "n": counts[full]})
        held.clear()

    for batch in batches:
        batch = batch[batch["language"].notna()]
        for language, (_, by_class, words) in zip(batch["language"], _profiles(batch["text"].tolist()), strict=True):
            counts = held.setdefault(language, np.zeros(WORD_BINS + _CLASSES, np.int64))
            counts[WORD_BINS:] += by_class
            np.add.at(counts, _bins(words), 1)
        if len(held) > 100:
            yield from flush()
    yield from flush()


def language_references(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Usual counts of each ``language`` over all documents, one row a language.

    ``classes`` counts characters by class, ``bins`` are those of the most common words,
    ``common`` their counts, and ``total`` counts all words.
    """
    rows = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    counts = (
        rows.mapInPandas(_language_counts, "language string, bin long, n long")
        .groupBy("language", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("is_word", F.col("bin") < WORD_BINS)
    )
    ranked = counts.select(
        "*",
        F.row_number().over(Window.partitionBy("language", "is_word").orderBy(F.desc("n"), "bin")).alias("rank"),
        F.sum(F.when(F.col("is_word"), F.col("n"))).over(Window.partitionBy("language")).alias("total"),
    ).where(F.col("rank") <= F.when(F.col("is_word"), COMMON_BINS).otherwise(_CLASSES))
    by_class = [F.sum(F.when(F.col("bin") == WORD_BINS + c, F.col("n")).otherwise(0)) for c in range(_CLASSES)]
    common = F.sort_array(F.collect_list(F.when(F.col("is_word"), F.struct("rank", "bin", "n"))))
    usual = ranked.where("total > 0").groupBy("language", "total").agg(F.array(*by_class).alias("classes"), common.alias("words"))
    return written(usual.select("language", "classes", "words.bin", "words.n", "total").toDF("language", "classes", "bins", "common", "total"), "language-references")


def divergence(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution."""
    own = counts / counts.sum()
    middle = (own + reference) / 2
    terms = [np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])) for x in (own, reference)]
    return float(np.sqrt(max(0.0, sum(terms) / 2)))


def _repeated_words(words: np.ndarray) -> int:
    """Words inside 3-word windows that occur more than once."""
    _, which, counts = np.unique(rolled(words, 3), return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(repeated)] |= repeated
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    judged_words: int = 100,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.4,
) -> DataFrame:
    """Add the statistics, distances and verdict of each document as the struct ``quality``.

    ``base_failed``: fewer than ``min_words`` words, or too many of them in repeated 3-word
    windows. Of the others, a document of ``judged_words`` or more is not ``kept`` if either
    distance from its language is too large. Documents whose language is null have null
    distances and are judged by the base rules alone. A null or
    empty text has zero counts and fails. An existing column ``quality`` is replaced.
    """
    references = language_references(docs, text, language).withColumnRenamed("language", "_language")
    usual = ["classes", "bins", "common", "total"]
    references = references.select("_language", F.struct(*usual).alias("_usual"))

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "base_failed boolean, kept boolean, class_distance double, word_distance double"
    )
    def measure(texts: pd.Series, languages: pd.Series, classes: pd.Series, bins: pd.Series, common: pd.Series, totals: pd.Series) -> pd.DataFrame:
        rows, references = [], {}
        for i in np.flatnonzero(~languages.duplicated() & totals.notna()):
            shares = common[i] / totals[i]
            references[languages[i]] = classes[i] / classes[i].sum(), bins[i], np.append(shares, 1 - shares.sum())
        for name, (whole, by_kind, words) in zip(languages, _profiles(texts.tolist()), strict=True):
            n, repeated = len(words), _repeated_words(words)
            failed = n < min_words or 100 * repeated > max_repeated_percent * n
            by_class = by_word = None
            if n and name in references:
                expected, frequent, shares = references[name]
                found = np.bincount(_bins(words), minlength=WORD_BINS)[frequent]
                by_class = divergence(by_kind, expected)
                by_word = divergence(np.append(found, n - found.sum()), shares)
            far = by_class is not None and (by_class > max_class_distance or by_word > max_word_distance)
            kept = not failed and not (n >= judged_words and far)
            rows.append((n, int(by_kind.sum()), int(by_kind[_SYMBOL]), _repeated_lines(whole), repeated, failed, kept, by_class, by_word))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"]
        return pd.DataFrame(rows, columns=names)

    rows = docs.select(F.struct("*").alias("doc"))
    spoken = F.col("doc")[language].cast("string")
    joined = rows.join(references, spoken == F.col("_language"), "left")
    quality = measure(F.col("doc")[text], spoken, *(F.col(f"_usual.{c}") for c in usual))
    return joined.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "quality"], quality.alias("quality"))
