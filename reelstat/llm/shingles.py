"""Word and shingle hashes of many texts at once, as numpy arrays.

A batch of texts is hashed byte by byte in a few vectorised steps instead of word by
word. Words are runs of anything but ASCII white space; ``A-Z`` count as ``a-z``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Texts are hashed together until they hold this many bytes, which bounds memory; one
#: longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: near-uniform output for any input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of about ``CHUNK_BYTES``, each with its first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


class Words(NamedTuple):
    """All words of some texts in order; ``at`` has each text's first word, and the end."""

    hashes: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def words_of(texts: list[bytes], fold: bool = True) -> Words:
    """Hash every word of the texts; ``fold`` takes ``A-Z`` as ``a-z``."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return Words(hashes, np.searchsorted(starts, begins), starts, ends, data)


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring hashes."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one without words
    has none.
    """
    words, at = words_of(texts)[:2]
    runs = rolled(words, width)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            out.append(rolled(np.append(words[a:b], np.uint64(b - a)), b - a + 1))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
