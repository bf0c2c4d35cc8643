"""Exact token counts, also of documents too long to encode in one go.

A tokenizer first cuts text into pieces that merge on their own. Where white space follows
other text a piece always ends, so counts of such stretches add up and can be remembered.
A huge document is encoded in overlapping chunks: each chunk's offsets are compared with
those of the chunk before, and the two are joined at the first boundary between pieces that
both have, from which on the encoder can't tell the chunk from the whole text. If the
overlap has no such boundary, it is widened.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

#: Documents of more characters are encoded in chunks of this length.
CHUNK = 32_768
OVERLAP = 512
#: Characters at a chunk's end whose pieces depend on what follows: contractions, runs of
#: white space and added tokens cut in two.
MARGIN = 64
#: Stretches remembered by a worker at most; then it starts anew.
MEMORY = 500_000

#: Stretches of text that a separable tokenizer encodes on their own.
STRETCH = re.compile(r"\s*\S+|\s+")
#: White space to Python but not to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter:
    """Counts tokens as the tokenizers library does, without added special tokens."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        cutter, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        #: Only a byte-level cutter without a normaliser is known to end pieces at white space.
        self.separable = (
            not spec["normalizer"]
            and cutter.get("type") == "ByteLevel"
            and cutter.get("use_regex", True)
            and not cutter.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
        )
        self.margin = max([MARGIN, *(2 * len(t["content"]) for t in added)])
        self.known: dict[str, int] = {}

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if not self.separable:
            return len(self._encode(text))
        if len(text) > self.chunk:
            return self.count_chunks(text)
        if SEPARATORS.search(text):
            return len(self._encode(text))
        known, stretches = self.known, STRETCH.findall(text)
        new = list({s for s in stretches if s not in known})
        if new:
            if len(known) + len(new) > MEMORY:
                known.clear()
                new = list(set(stretches))
            for stretch, encoding in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
                known[stretch] = len(encoding)
        return sum(map(known.__getitem__, stretches))

    def _boundaries(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Where pieces of ``text[start:end]`` begin, with the tokens before each; all its tokens."""
        encoding = self._encode(text[start:end])
        found, piece = {}, object()
        for i, (word, (at, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
            if word != piece:
                found[start + at], piece = i, word
        return found, len(encoding)

    def count_chunks(self, text: str) -> int:
        """Tokens of the whole text from overlapping chunks joined at common boundaries."""
        end = self.chunk
        left, total = self._boundaries(text, 0, end)
        before, joined = 0, 0  # tokens before the last joint; its place
        while end < len(text):
            overlap, last = self.overlap, end
            while True:
                start = max(joined, last - overlap)
                if start == joined:
                    end = last + max(self.chunk, last - start)
                else:
                    end = start + max(self.chunk, 2 * overlap)
                right, size = self._boundaries(text, start, end)
                common = [b for b in left if start < b <= last - self.margin and b in right] if start > joined else [joined]
                if common:
                    break
                overlap *= 2
            joint = min(common)
            before += left[joint] - left.get(joined, 0)
            joined, left, total = joint, right, size
        return before + total - left.get(joined, 0)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizers file that every executor can open. A null text
    counts as empty. Existing columns of these names are replaced.
    """

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer)
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"), "n_tokens": n_tokens(F.col(text))})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
