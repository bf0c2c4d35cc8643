"""SentencePiece encoding and decoding by a search that streams.

Text is segmented from left to right as the model's own encoder does it. The scores of a BPE
model are the order in which pieces are joined: a segmentation is the encoder's if each two
neighbours stay apart when their text is joined in that order, and every beginning of a text
has exactly one such segmentation. Scores of a unigram model are log probabilities, whose
largest sum wins.

Only paths that can still grow matter, those that end within the longest piece's length; as
soon as all of them share a boundary, the ids before it are final and leave memory. Most text
converges at every word, so words' ids are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: A worker remembers about the last so many different words, and as many before them.
MEMORY = 400_000
#: Characters that are searched at a time.
WINDOW = 64


class StreamingEncoder:
    """Encodes and decodes with the pieces, scores and normaliser of a model file."""

    def __init__(self, path: str) -> None:
        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        #: Piece or beginning of one: its id, or -1 if it is no piece itself.
        self.prefixes: dict[str, int] = {}
        for i in plain:
            piece = model.id_to_piece(i)
            for end in range(1, len(piece)):
                self.prefixes.setdefault(piece[:end], -1)
            self.prefixes[piece] = i
        self.characters = {piece for piece, i in self.prefixes.items() if len(piece) == 1 and i >= 0}
        self.longest = max(map(len, self.prefixes))
        self.scores = [model.get_score(i) for i in ids]
        #: Places in the joining order are whole numbers, log probabilities aren't.
        self.joining = all(self.scores[i].is_integer() for i in plain)
        self.order = {piece: self.scores[i] for piece, i in self.prefixes.items() if i >= 0}
        self.stay_apart = lru_cache(MEMORY)(lambda left, right: self.join(left + right) == ([left, right] if left else [right]))
        self.unknown = min(self.scores[i] for i in plain) - UNKNOWN_PENALTY
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.spelled = [b""] * len(ids)
        for i in plain:
            self.spelled[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.prefixed = model.normalize("a") != "a"
        #: If no piece goes on past a space, all paths meet where a space follows other text.
        self.crossing = any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in plain)
        self.stretches = re.compile(".+" if self.crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        #: Ids of recent and of older words, by what stands in front of them.
        self.known: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}

    def _spell(self, char: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in char.encode()) if self.bytes else (self.model.unk_id(),)

    def join(self, text: str) -> list[str]:
        """Characters of a short text joined to pieces, the best score first, then from the left."""
        parts, order = list(text), self.order
        scores = [order.get(a + b, -inf) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > -inf:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = order.get(parts[at - 1] + parts[at], -inf)
            if at < len(scores):
                scores[at] = order.get(parts[at] + parts[at + 1], -inf)
        return parts

    def _word(self, text: str) -> Iterator[int]:
        """Ids of normalised text that is short as a rule."""
        if not self.joining or len(text) > WINDOW:
            yield from self.stream(text)
            return
        for part in self.join(text):
            piece = self.prefixes.get(part, -1)
            if piece >= 0:
                yield piece
            else:
                yield from self._spell(part)

    def stream(self, text: str, window: int = WINDOW) -> Iterator[int]:
        """Ids of normalised text, yielded as soon as no other path can change them.

        ``window`` characters are searched at a time; it only grows while paths don't meet.
        """
        prefixes, scores, reach, size = self.prefixes, self.scores, self.longest, window
        done, last = 0, ""  # the piece in front of the window
        while done < len(text):
            span = min(size, len(text) - done)
            best = [-inf] * (span + reach)
            best[0] = 0.0
            before, pieces = [0] * (span + reach), [-1] * (span + reach)
            for start in range(span):
                score = best[start]
                if score == -inf:
                    continue
                at = done + start
                left = text[done + before[start] : at] if start else last
                for to in range(at + 1, min(at + reach, len(text)) + 1):
                    piece = prefixes.get(text[at:to])
                    if piece is None:
                        break
                    if piece >= 0 and (not self.joining or self.stay_apart(left, text[at:to])):
                        total = 0.0 if self.joining else score + scores[piece]
                        if total > best[to - done]:
                            best[to - done], before[to - done], pieces[to - done] = total, start, piece
                if text[at] not in self.characters and (not self.joining or self.stay_apart(left, text[at])):
                    total = 0.0 if self.joining else score + self.unknown
                    if total > best[start + 1]:
                        best[start + 1], before[start + 1], pieces[start + 1] = total, start, -1
            if done + span == len(text):
                meeting = span
            else:  # step back from the farthest open end until all paths meet
                ends = {end for end in range(span, span + reach) if best[end] > -inf}
                while len(ends) > 1:
                    farthest = max(ends)
                    ends.remove(farthest)
                    ends.add(before[farthest])
                meeting = ends.pop()
            final, end = [], meeting
            while end:
                final.append(end)
                end = before[end]
            for end in reversed(final):
                if pieces[end] >= 0:
                    yield pieces[end]
                else:
                    yield from self._spell(text[done + end - 1])
            if meeting:
                last = text[done + before[meeting] : done + meeting]
            done += meeting
            size = window if meeting else 2 * size

    def _recall(self, parts: list[str], before: str = "") -> np.ndarray:
        """Ids of the parts, each with ``before`` in front."""
        known, older = self.known.get(before, ({}, {}))
        if len(known) > MEMORY:
            known, older = {}, known  # words still in use come back from the older half
        self.known[before] = known, older
        for part in set(parts).difference(known):
            ids = older.get(part)
            known[part] = np.array([*self._word(before + part)], np.int32).tobytes() if ids is None else ids
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        text = self.model.normalize(text)
        single = text[:1] == SPACE and text[-1:] != SPACE and SPACE * 2 not in text
        if single and not self.crossing:  # the usual case: one space before every word
            return self._recall(text[1:].split(SPACE), SPACE)
        return self._recall(self.stretches.findall(text))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


@lru_cache(maxsize=2)
def _encoder(path: str) -> StreamingEncoder:
    return StreamingEncoder(path)


def encode(docs: DataFrame, model: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the piece ids of each whole text as the array ``into``; null stays null.

    ``model`` is the path of a SentencePiece model that every executor can open.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = _encoder(model)
        return pd.Series([None if t is None else encoder.encode(t) for t in texts], dtype=object)

    return docs.withColumn(into, ids(F.col(text)))


def decode(docs: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the array ``ids`` stands for as ``into``; null stays null."""

    @F.pandas_udf("string")
    def texts(arrays: pd.Series) -> pd.Series:
        encoder = _encoder(model)
        return pd.Series([None if a is None else encoder.decode(a) for a in arrays], dtype=object)

    return docs.withColumn(into, texts(F.col(ids)))
