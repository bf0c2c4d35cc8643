"""Runs: stretches of a text that repeat the same words over and over.

A run is periodic and can't be extended. Its root, the repeated part, begins somewhere in it
with the longest Lyndon word at that place, by one of two opposite orders of the words. The
first phase of Baier's suffix sorter groups suffixes by just these Lyndon words, so it is run
once for each order; roots that repeat are extended as far as the text agrees with itself.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.shingles import chunks, mix, rolled, words_of

#: Words in the sequences that show which stretches of a text can hold a run.
GRAM = 3


def lyndon_lengths(words: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each place of a sequence of small integers.

    Suffixes start in groups by their first word. From the highest group down, each suffix
    lengthens the nearest earlier one of a lower group by its own Lyndon word, and suffixes
    lengthened alike move up into a group of their own. What is left of a group when its turn
    comes has the Lyndon words sought.
    """
    n = len(words)
    before, after = list(range(-1, n)), list(range(1, n + 1))  # nearest places in groups still to come
    length, group = [1] * n, list(words)
    members: list[list[int]] = [[] for _ in range(max(words) + 1)]
    for i, word in enumerate(words):
        members[word].append(i)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    current = len(members) - 1
    while current >= 0:
        lengthened: dict[int, int] = {}
        size = 0
        for i in members[current]:
            if group[i] == current:  # it has not moved up
                size = length[i]
                a, b = before[i], after[i]
                before[b] = a
                if a >= 0:
                    after[a] = b
                    lengthened[a] = lengthened.get(a, 0) + size
        alike: dict[tuple[int, int], list[int]] = {}
        for i, by in lengthened.items():
            length[i] += by
            alike.setdefault((by, group[i]), []).append(i)
        # The more repetitions follow, the greater a suffix: longest ones come to lie highest.
        for by, old in sorted(alike, reverse=True) if len(alike) > 1 else alike:
            new, top = len(members), higher[old]
            members.append(alike[by, old])
            for i in members[new]:
                group[i] = new
            lower.append(old)
            higher.append(top)
            lower[top], higher[old] = new, new
        current = lower[current]
    return length


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sequences have in common before they first differ."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def runs(words: np.ndarray, times: int, at_least: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``at_least`` words and ``times`` periods."""
    ids = np.unique(words, return_inverse=True)[1]
    found = set()
    for order in (ids, ids.max() - ids):
        lengths = np.array(lyndon_lengths(order.tolist()))
        starts = np.arange(len(ids))
        # A run of so many periods has a root less in a row, wherever its first root begins.
        for root in range(1, times - 1):
            at = starts + root * lengths[starts]
            starts = starts[at < len(ids)]
            starts = starts[lengths[starts + root * lengths[starts]] == lengths[starts]]
        reached: dict[int, int] = {}  # where the last run of a period ends
        for i, period in zip(starts.tolist(), lengths[starts].tolist(), strict=True):
            if i + 2 * period <= reached.get(period, 0):
                continue
            forward = _agreement(ids[i:], ids[i + period :])
            back = _agreement(ids[:i][::-1], ids[: i + period][::-1])
            length = back + period + forward
            if forward + back >= period:
                reached[period] = i + period + forward
            if length >= max(at_least, times * period):
                found.add((i - back, length, period))
    return found


def _stretches(hashes: np.ndarray, at: np.ndarray, times: int, at_least: int) -> list[tuple[int, int]]:
    """Word ranges outside of which no text can have a run.

    Every short word sequence in a run occurs in it once for each period but one. Ranges are
    cut at sequences that occur less often in them until nothing changes.
    """
    often = min(times - 1, max(at_least, times) - GRAM + 1)
    grams = rolled(hashes, GRAM)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(grams)]
    places = np.arange(len(grams))
    places = places[places + GRAM <= at[owner + 1]]
    owner = owner[places]
    while True:
        _, number, counts = np.unique(mix(grams[places] + mix(owner.astype(np.uint64))), return_inverse=True, return_counts=True)
        kept = counts[number] >= often
        places, owner = places[kept], owner[kept]
        first = np.flatnonzero(np.concatenate((np.ones(len(places[:1]), bool), (np.diff(places) > 1) | (np.diff(owner) > 0))))
        sizes = np.diff(np.append(first, len(places)))
        long = sizes + GRAM - 1 >= at_least
        if kept.all() and long.all():
            return [(a, a + size + GRAM - 1) for a, size in zip(places[first].tolist(), sizes.tolist(), strict=True)]
        inside = np.repeat(long, sizes)
        places, owner = places[inside], np.repeat(np.arange(len(first)), sizes)[inside]


def _find(texts: list[str | None], times: int, at_least: int) -> pd.DataFrame:
    rows = []
    for _, held in chunks(texts):
        hashes, at = words_of(held, fold=False)[:2]
        found: list[list[tuple[int, int, int]]] = [[] for _ in held]
        for a, b in _stretches(hashes, at, times, at_least):
            text = int(np.searchsorted(at, a, "right")) - 1
            found[text] += [(start + a - int(at[text]), *rest) for start, *rest in runs(hashes[a:b], times, at_least)]
        for text, own in zip(held, found, strict=True):
            words = text.split()
            own.sort(key=lambda run: (run[0], run[2]))
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = compress(words, kept.tolist())
            starts, lengths, periods = zip(*own, strict=True) if own else ((), (), ())
            rows.append((starts, lengths, periods, b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])


def find(docs: DataFrame, text: str = "text", times: int = 4, at_least: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed``: the text with each run's first period only.

    A run is a stretch of at least ``at_least`` words and ``times`` times its smallest period.
    ``runs`` is an array of ``start`` (a word's number from 0), ``length`` and ``period``, by
    start and then period. Words are divided by ASCII white space; ``collapsed`` joins those
    that no run repeats by single blanks. A null text counts as empty. Existing columns of
    these names are replaced. Runs need at least two periods and three words.
    """
    if times < 2 or at_least < GRAM:
        raise ValueError("runs need at least two periods and three words")

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        return _find(texts.tolist(), times, at_least)

    found = docs.select(F.struct("*").alias("doc"), search(F.col(text)).alias("found"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return found.select(*own, F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")
