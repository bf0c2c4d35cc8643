"""License scan: MinHash bands find likely licenses, exact containment confirms them.

Texts are cut into overlapping windows about as long as a template, so that any occurrence
lies whole in one window. A window and a template that share the value of any MinHash band
are compared exactly: the share of the template's five-word shingles in the window.

Licenses and their versions repeat much of each other. Where several match one passage, the
shingles that only one of them has decide which it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.shingles import chunks, rolled, words_of

WIDTH = 5
#: One hash a band. A window has less than four times a template's shingles, so a match with
#: containment 0.8 has a similarity of 0.19 or more; 64 bands miss that about once in 700,000.
BANDS = 64

#: Licenses match the same passage if the smaller one shares this much of what was found.
SAME_PASSAGE = 0.3

_NONE = np.uint64((1 << 64) - 1)
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Letters, digits and what isn't ASCII; everything else separates words.
_SEPARATED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


@dataclass(frozen=True)
class Template:
    """A license text: its name, shingle hashes, how often each occurs, and MinHash band values."""

    name: str
    shingles: np.ndarray
    times: np.ndarray
    bands: np.ndarray

    @property
    def block(self) -> int:
        """The power of two that is no less than the number of shingles."""
        return 1 << (len(self.shingles) - 1).bit_length()


def template(name: str, text: str) -> Template:
    """A template from a text of five words or more."""
    shingles, times = np.unique(rolled(words_of([text.encode().translate(_SEPARATED)]).hashes, WIDTH), return_counts=True)
    if not len(shingles):
        raise ValueError(f"license text {name!r} has fewer than {WIDTH} words")
    return Template(name, shingles, times, np.array([(shingles * factor).min() for factor in _FACTORS]))


def bundled_templates() -> list[Template]:
    """The texts, notices and short statements kept beside this module, one a file.

    A file is named for its license; what follows two underscores tells several apart.
    """
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [template(f.stem.split("__")[0], f.read_text(encoding="utf-8")) for f in files]


def _likely_windows(shingles: np.ndarray, unusable: np.ndarray, wanted: list[Template]) -> set[tuple[int, int]]:
    """Template number and first shingle of each window that shares a band value.

    Windows are two blocks long and start at every block; minima of longer blocks are those
    of their halves.
    """
    blocks = {block: [k for k, t in enumerate(wanted) if t.block == block] for block in {t.block for t in wanted}}
    found = set()
    for band, factor in enumerate(_FACTORS):
        minima, block = shingles * factor, 1
        minima[unusable] = _NONE
        while True:
            if block in blocks:
                windows = np.minimum(minima, np.append(minima[1:], _NONE))
                values = np.array([wanted[k].bands[band] for k in blocks[block]])
                ends = np.zeros(4096, bool)  # most windows end in other bits than all values
                ends[values % np.uint64(4096)] = True
                possible = np.flatnonzero(ends[windows % np.uint64(4096)])
                for k, value in zip(blocks[block], values, strict=True):
                    found.update((k, at * block) for at in possible[windows[possible] == value].tolist())
            if block >= max(blocks):
                break
            minima = np.append(minima, _NONE) if len(minima) % 2 else minima
            minima, block = np.minimum(minima[::2], minima[1::2]), 2 * block
    return found


def _occurrences(hits: np.ndarray, which: np.ndarray, t: Template, containment: float) -> Iterator[tuple[float, int, int]]:
    """Share found, first and last hit of each occurrence of a template.

    An occurrence spans two blocks at most and ends where the text starts over, which is
    where a shingle comes more often than the template has it.
    """
    hits, which, times = hits.tolist(), which.tolist(), t.times
    seen: Counter[int] = Counter()
    start, last, enough = 0, 0, False
    for i, (at, shingle) in enumerate(zip(hits, which, strict=True)):
        if enough and (at - hits[start] >= 2 * t.block or seen[shingle] >= times[shingle]):
            yield len(+seen) / len(times), hits[start], hits[last]
            seen.clear()
            start, enough = i, False
        seen[shingle] += 1
        last = i
        while not enough and (at - hits[start] >= 2 * t.block or seen[which[start]] > times[which[start]]):
            seen[which[start]] -= 1
            if not seen[which[start]]:
                del seen[which[start]]
            start += 1
        enough = enough or len(seen) >= containment * len(times)
    if enough:
        yield len(+seen) / len(times), hits[start], hits[last]


@dataclass(eq=False)
class _Match:
    template: Template
    share: float
    first: int
    last: int


def _decide(matches: list[_Match], shingles: np.ndarray) -> list[_Match]:
    """One match for each passage, over all that matched there."""
    kept: list[_Match] = []
    for new in sorted(matches, key=lambda m: (-m.share * len(m.template.shingles), m.first, m.template.name)):
        for old in [k for k in kept if k.first <= new.last and new.first <= k.last]:
            first, last = min(old.first, new.first), max(old.last, new.last)
            a, b = old.template.shingles, new.template.shingles
            if old.template.name != new.template.name:
                passage = np.unique(shingles[first : last + 1])
                found = np.isin(b, passage)
                if np.isin(b[found], a).sum() < SAME_PASSAGE * found.sum():
                    continue  # another license that stands inside or beside the old one
                only_old, only_new = np.setdiff1d(a, b), np.setdiff1d(b, a)
                # Nothing of its own speaks neither for nor against a license.
                for_old, for_new = (np.isin(x, passage).mean() if len(x) else 0.5 for x in (only_old, only_new))
                if (for_new, new.share) > (for_old, old.share):
                    kept.remove(old)
                    new = _Match(new.template, new.share, first, last)
                    continue
            old.first, old.last = first, last
            break
        else:
            kept.append(new)
    return kept


def find_licenses(texts: list[str | None], wanted: list[Template], containment: float) -> Iterator[list[tuple]]:
    """Each text's licenses as name, containment, start and end (code points), by start."""
    for _, held in chunks(texts):
        words = words_of([t.translate(_SEPARATED) for t in held])
        shingles = rolled(words.hashes, WIDTH)
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in held])))
        # Shingles that run into the next text.
        unusable = np.unique(np.concatenate([np.arange(max(0, b - WIDTH + 1), b) for b in words.at[1:]]))
        stretches: dict[tuple[int, int], list[list[int]]] = {}  # overlapping windows by text and template
        for k, first in sorted(_likely_windows(shingles, unusable[unusable < len(shingles)], wanted)) if len(shingles) else ():
            last = first + 2 * wanted[k].block
            for i in range(np.searchsorted(words.at, first, "right") - 1, len(held)):
                if words.at[i] >= last:
                    break
                a, b = max(first, words.at[i]), min(last, words.at[i + 1] - WIDTH + 1)
                own = stretches.setdefault((i, k), [])
                if own and a <= own[-1][1]:
                    own[-1][1] = max(b, own[-1][1])
                elif b > a:
                    own.append([a, b])
        matches: list[list[_Match]] = [[] for _ in held]
        for (i, k), own in stretches.items():
            t = wanted[k]
            for a, b in own:
                which = np.minimum(np.searchsorted(t.shingles, shingles[a:b]), len(t.shingles) - 1)
                hits = np.flatnonzero(t.shingles[which] == shingles[a:b])
                matches[i] += [_Match(t, *found) for found in _occurrences(hits + a, which[hits], t, containment)]
        for i, text in enumerate(held):
            rows = []
            for m in _decide(matches[i], shingles):
                start, end = int(words.starts[m.first] - begins[i]), int(words.ends[m.last + WIDTH - 1] - begins[i])
                rows.append((m.template.name, m.share, len(text[:start].decode()), len(text[:end].decode())))
            yield sorted(rows, key=lambda r: (r[2], r[0]))


def scan(docs: DataFrame, wanted: list[Template] | None = None, text: str = "text", containment: float = 0.8) -> DataFrame:
    """Add the licenses found in each whole text as the array ``licenses``, by start.

    Each separate occurrence has its ``license``, ``containment``, ``start`` and ``end`` in
    code points. Case and punctuation don't matter. Null and empty texts have
    none. ``wanted`` defaults to the bundled templates. An existing column ``licenses`` is
    replaced.
    """
    wanted = bundled_templates() if wanted is None else wanted

    @F.pandas_udf("array<struct<license:string,containment:double,start:int,end:int>>")
    def licenses(texts: pd.Series) -> pd.Series:
        return pd.Series(list(find_licenses(texts.tolist(), wanted, containment)), dtype=object)

    return docs.withColumn("licenses", licenses(F.col(text)))
