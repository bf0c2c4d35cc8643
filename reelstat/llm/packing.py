"""Packing documents into training sequences of fixed length.

Only the lengths of pieces matter for packing, and there are no more different lengths than
tokens in a sequence. So Spark counts the pieces of each length, one plan is made for all
pieces of a length at once, and each piece finds its place from its number among those of
its length. The plan first fixes small sets of pieces that no other choice can beat, as in
Martello and Toth's reduction, then fills the rest best-fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import written
from reelstat.llm.token_counts import MEMORY, TokenCounter

#: White space beyond ASCII, in UTF-8.
WIDE_SPACE = re.compile(b"|".join(chr(c).encode() for c in range(0x80, 0x3001) if chr(c).isspace()))
#: The lengths of the pieces in a sequence, in order.
Pattern = tuple[int, ...]


def piece_ends(added: Iterable[str]) -> np.ndarray:
    """For two neighbouring bytes of UTF-8, whether a byte-level tokenizer always cuts between them.

    It cuts after letters, digits and punctuation where another kind follows, except after an
    apostrophe, which may begin a contraction. Beyond ASCII only white space is told apart, and
    what precedes it must not be ``WIDE_SPACE``. Tokens in ``added`` are never cut.
    """
    kind = np.zeros(256, np.int8)
    kind[128:] = 5
    for number, characters in enumerate((ascii_letters, digits, punctuation, " \t\n\r\v\f"), 1):
        kind[[*characters.encode()]] = number
    left, right = kind[:, None], kind
    ends = np.isin(left, (1, 2, 3)) & np.isin(right, (1, 2, 3, 4)) & (left != right) | (left == 5) & (right == 4)
    ends[ord("'")] = right == 4
    for a, b in chain.from_iterable(pairwise(token.encode()) for token in added):
        ends[a, b] = False
    return ends


class TokenEncoder(TokenCounter):
    """Token ids as the tokenizers library gives them, packed as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.packed: dict[str, bytes] = {}
        self.ends = piece_ends(t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    def _pack(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [packed[4 * a : 4 * b] for a, b in pairwise(accumulate(map(len, ids), initial=0))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, without added special tokens.

        All texts are cut into stretches at once, and each different stretch is encoded once.
        """
        if not self.separable:
            return self._pack(texts)
        if len(self.packed) > MEMORY:
            self.packed.clear()
        encoded = [t.encode() for t in texts]
        joined, bounds = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        data, cut = np.frombuffer(joined, np.uint8), np.zeros(len(joined) + 1, bool)
        cut[1:-1] = self.ends[data[:-1], data[1:]]
        cut[[space.end() for space in WIDE_SPACE.finditer(joined)]] = False
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        stretches = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(joined)).dictionary_encode()
        different = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [s for s in different if s not in self.packed]
        self.packed.update(zip(new, self._pack(new), strict=True))
        ids = np.array([self.packed[s] for s in different], object)[stretches.indices.to_numpy()]
        return [b"".join(ids[a:b]) for a, b in pairwise(np.searchsorted(starts, bounds))]


@lru_cache(maxsize=2)
def _encoder(path: str) -> TokenEncoder:
    return TokenEncoder(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    All pieces but a document's first are full. ``part`` and ``nth`` number the pieces of each
    length: ``nth`` counts them within one task's output, ``part``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = _encoder(tokenizer), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc, encoded in enumerate(encoder.encode([text or "" for text in batch.column("text").to_pylist()])):
                ids = encoded + end
                total = len(ids) // 4
                starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((doc, piece, a, b - a, ids[4 * a : 4 * b], part, seen[b - a]))
                    seen[b - a] += 1
            if rows:
                doc, *columns = zip(*rows, strict=True)
                made = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *made], ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, piece int, start long, length long, ids binary, part long, nth long"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


class Stock:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: list[int]) -> None:
        self.counts = list(counts)

    def largest(self, limit: int, *taken: int) -> int:
        """The greatest length up to ``limit`` left besides the ``taken`` pieces; 0 if there is none."""
        return next((s for s in range(min(limit, len(self.counts) - 1), 0, -1) if self.counts[s] > taken.count(s)), 0)

    def smallest(self, number: int, above: int, *taken: int) -> list[int]:
        """The ``number`` shortest pieces longer than ``above`` besides the ``taken`` ones, or fewer."""
        found: list[int] = []
        for s in range(above + 1, len(self.counts)):
            if self.counts[s]:
                found += [s] * min(number - len(found), self.counts[s] - taken.count(s))
                if len(found) == number:
                    break
        return found

    def fullest_pair(self, room: int, *taken: int) -> int:
        """The greatest sum of two pieces besides the ``taken`` ones that fits into ``room``; 0 if none does."""
        counts = np.array(self.counts[: room + 1])
        for s in taken:
            if s <= room:
                counts[s] -= 1
        below = np.maximum.accumulate(np.where(counts > 0, np.arange(room + 1), 0))
        a = np.flatnonzero(counts)
        b = below[room - a]
        b = np.where((b == a) & (counts[a] == 1), below[a - 1], b)
        return int((a + b)[b > 0].max(initial=0))

    def take(self, pattern: Pattern) -> int:
        """Place as many sequences of this pattern as there are pieces for; how many."""
        times = min(self.counts[s] // pattern.count(s) for s in pattern)
        for s in pattern:
            self.counts[s] -= times
        return times


def dominant(stock: Stock, size: int, capacity: int) -> Pattern | None:
    """A set with a piece of this length that is at least as good as every other such set.

    A set is as good as another if the other's pieces, some of them put together, fit into
    its own. Some best packing then contains it. As pieces go the reasons stay true, so the
    set may be repeated as long as its pieces last. None if no set of up to three is so good.
    """
    room = capacity - size

    def fit(found: list[int], number: int) -> bool:
        return len(found) == number and sum(found) <= room

    first = stock.largest(room, size)
    if not first:
        return (size,)
    if first == room or not fit(stock.smallest(2, 0, size), 2):
        return size, first
    if fit(stock.smallest(3, 0, size), 3):
        return None
    # At most two more pieces fit.
    if first >= stock.fullest_pair(room, size):
        return size, first
    second = stock.largest(room - first, size, first)
    if second and not fit(stock.smallest(2, second, size), 2):
        return size, first, second
    return None


def reduce(stock: Stock, capacity: int) -> Iterator[tuple[Pattern, int]]:
    """Place dominant sets until there are no more; each pattern with its number of sequences."""
    changed = True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while stock.counts[size] and (pattern := dominant(stock, size, capacity)):
                yield pattern, stock.take(pattern)
                changed = True


def best_fit(stock: Stock, capacity: int) -> Iterator[tuple[Pattern, int]]:
    """Place what is left, longest pieces first, each where it leaves the least room."""
    by_room: dict[int, list[tuple[Pattern, int]]] = {}
    for size in range(capacity, 0, -1):
        while left := stock.counts[size]:
            room = min((r for r in by_room if r >= size), default=capacity)
            pattern, times = by_room[room].pop() if room in by_room else ((), left)
            if room in by_room and not by_room[room]:
                del by_room[room]
            each = min(room // size, left)
            filled = min(times, left // each)
            if pattern and times > filled:
                by_room.setdefault(room, []).append((pattern, times - filled))
            by_room.setdefault(room - each * size, []).append((pattern + (size,) * each, filled))
            stock.counts[size] -= each * filled
    yield from chain.from_iterable(by_room.values())


class Plan:
    """Where the pieces of each length go: the n-th one finds its sequence and offset."""

    def __init__(self, counts: list[int], capacity: int) -> None:
        """``counts`` holds the number of pieces of each length from 0 to ``capacity``."""
        stock, placed, self.sequences = Stock(counts), [0] * (capacity + 1), 0
        rows = []
        for pattern, times in chain(reduce(stock, capacity), best_fit(stock, capacity)):
            offset = 0
            for size in dict.fromkeys(pattern):
                each = pattern.count(size)
                rows.append((size, placed[size], each, self.sequences, offset))
                placed[size] += each * times
                offset += each * size
            self.sequences += times
        self.runs = np.array(sorted(rows), np.int64).reshape(-1, 5)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by their length and number among those of this length."""
        size, first, each, sequence, offset = self.runs.T
        at = np.searchsorted((size << 48) + first, (length << 48) + rank, "right") - 1
        turn = rank - first[at]
        return sequence[at] + turn // each[at], offset[at] + turn % each[at] * length


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizers file that every executor can open. Each document
    is its token ids and ``end_id``; only one longer than ``capacity`` is cut, so that all its
    pieces but the first are full. ``ids`` holds a piece's ids as little-endian 32-bit integers.
    Pieces of a sequence follow each other from offset 0 without gaps. A null or empty text is
    ``end_id`` alone; repeated rows are packed as often as they occur. Other columns are left out.
    """
    cut = written(pieces(docs, tokenizer, capacity, end_id, doc_id, text), "pieces")
    sizes = written(cut.groupBy("part", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    counts = [0] * (capacity + 1)
    for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most capacity rows
        counts[row["length"]] = row["pieces"]
    plan = Plan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    placed = cut.join(before, ["part", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences as ``sequence_id`` and ``ids``, ready for training."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
