"""Personal data: known forms, and identifiers found by the contexts they share.

Patterns find entities of known form. These seeds teach the word contexts in which
identifiers stand; contexts and identifiers form a graph that Spark scores in rounds, and
confident contexts reveal identifiers of forms that no pattern describes, such as customer
or membership numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.shingles import chunks, words_of
from reelstat.llm.storage import written

KINDS = ("email", "ip", "card", "phone", "context")
SPANS = "array<struct<start:int,end:int,kind:string>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it; looking back keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_WORD = re.compile(r"[^ \t-\r]+")
_THREE_DIGITS = re.compile(r"[0-9]{3}")
_EDGES = ".,;:!?\"'()[]{}<>*&%$#|"
#: Characters before an entity that are searched for its context words.
_REACH = 200

#: Word frequencies are kept in hashed bins; a collision only makes a context less telling.
WORD_BINS = 1 << 16


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_entities(text: str) -> list[tuple[int, int, str]]:
    """Emails, IPv4 addresses, payment cards and phone numbers, each as start, end and kind."""
    found = []
    free = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The three words before an entity, and the two before with the one after."""
    before = ["^", "^", "^", *text[max(0, start - _REACH) : start].lower().split()][-3:]
    after = [*text[end : end + _REACH].lower().split(), "$"][0]
    return [" ".join([*before, "_"]), " ".join([*before[1:], "_", after])]


def _sightings(text: str) -> list[tuple[int, int, str, bool, str]]:
    """Seeds and other identifier-like words (six characters, three digits in a row) in their contexts."""
    seeds = known_entities(text)
    spans = [(start, end, True) for start, end, _ in seeds]
    if _THREE_DIGITS.search(text):
        at = 0
        for m in _WORD.finditer(text):
            if _THREE_DIGITS.search(m[0]):
                start = m.end() - len(m[0].lstrip(_EDGES))
                end = m.start() + len(m[0].rstrip(_EDGES))
                while at < len(seeds) and seeds[at][1] <= start:
                    at += 1
                if end - start >= 6 and all(end <= s[0] or start >= s[1] for s in seeds[at : at + len(KINDS)]):
                    spans.append((start, end, False))
    return [(a, b, text[a:b].lower(), seed, c) for a, b, seed in spans for c in _contexts(text, a, b)]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(WORD_BINS, np.int64)
    for batch in batches:
        for _, held in chunks(batch["text"].tolist()):
            total += np.bincount((words_of(held).hashes % np.uint64(WORD_BINS)).astype(np.int64), minlength=WORD_BINS)
    yield pd.DataFrame({"bin": np.flatnonzero(total), "n": total[total > 0]})


def learn_contexts(docs: DataFrame, text: str = "text", rounds: int = 3, min_confidence: float = 0.8, min_support: int = 5) -> DataFrame:
    """Identifiers of unknown form found by context: ``text_key`` (MD5 of the text), ``start``, ``end``.

    Each round gives a context the share of its different identifiers that are known or
    already believed, out of those seen plus those its words would meet by chance, so that
    contexts of everyday words prove nothing. An identifier is believed as much as its best
    context with ``min_support`` believed identifiers. The last round's contexts that reach
    ``min_confidence`` yield the result.
    """
    texts = docs.select(F.col(text).alias("text"))
    counts = texts.mapInPandas(_word_counts, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()  # at most WORD_BINS rows
    frequency = np.zeros(WORD_BINS)
    frequency[counts["bin"]] = counts["n"]
    words = max(1.0, frequency.sum())

    @F.pandas_udf("array<struct<start:int,end:int,value:string,seed:boolean,context:string>>")
    def sightings(texts: pd.Series) -> pd.Series:
        return pd.Series([_sightings(t) if t else [] for t in texts], dtype=object)

    @F.pandas_udf("double")
    def by_chance(contexts: pd.Series) -> pd.Series:
        """Times that the context's words would meet if they were drawn one by one."""
        out = []
        for context in contexts:
            hashes = words_of([" ".join(w for w in context.split(" ") if w not in "^_$").encode()]).hashes
            shares = frequency[(hashes % np.uint64(WORD_BINS)).astype(np.int64)] / words
            out.append(float(words * np.prod(shares)) if len(shares) else words)
        return pd.Series(out, dtype="float64")

    seen = written(
        texts.select(F.md5("text").alias("text_key"), F.explode(sightings("text")).alias("s")).select("text_key", "s.*"),
        "identifier-sightings",
    )
    links = seen.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    contexts = links.groupBy("context").agg(F.count("*").alias("identifiers"), F.count_if("seed").alias("seeds"))
    # Support can only come from seeds at first, and chance is worth asking only for supported contexts.
    contexts = contexts.where(F.col("identifiers") >= min_support).withColumn("chance", by_chance("context"))
    # Read back from files, these tables leave Spark free to split very common contexts and identifiers.
    contexts = written(contexts, "contexts")
    links = written(links.join(contexts, "context"), "identifier-contexts")
    belief = links.select("value", F.col("seed").cast("double").alias("belief")).groupBy("value").agg(F.max("belief").alias("belief"))
    belief = written(belief, "identifier-beliefs")
    for step in range(rounds):
        scored = (
            links.join(belief, "value")
            .groupBy("context", "identifiers", "chance")
            .agg(F.sum("belief").alias("believed"), F.count_if(F.col("belief") >= min_confidence).alias("support"))
            .withColumn("confidence", F.col("believed") / (F.col("identifiers") + F.col("chance")))
            .where((F.col("support") >= min_support))
            .select("context", "confidence")
        )
        if step < rounds - 1:
            belief = written(
                links.join(scored, "context", "left")
                .groupBy("value")
                .agg(F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("belief")),
                "identifier-beliefs",
            )
    confident = scored.where(F.col("confidence") >= min_confidence).select("context")
    return seen.where(~F.col("seed")).join(confident, "context", "left_semi").select("text_key", "start", "end").distinct()


def find(docs: DataFrame, text: str = "text", **settings: float) -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, with the array ``entities`` by start.

    ``entities`` has ``start``, ``end`` (code points, end exclusive) and ``kind``. Null and
    empty texts have none; rows with the same text get the same entities.
    """

    @F.pandas_udf(SPANS)
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([known_entities(t) if t else [] for t in texts], dtype=object)

    more = written(learn_contexts(docs, text, **settings), "identifiers-by-context")
    more = more.groupBy("text_key").agg(F.collect_list(F.struct("start", "end", F.lit("context").alias("kind"))).alias("more"))
    more = written(more, "identifiers-by-text")
    rows = docs.select(F.struct("*").alias("doc"), F.md5(F.col(text)).alias("text_key"), known(F.col(text)).alias("known"))
    both = F.concat("known", F.coalesce("more", F.array().cast(SPANS)))
    return rows.join(more, "text_key", "left").select("doc", by_start(both).alias("entities"))


def by_start(spans: Column) -> Column:
    """Spans in order of their start, equal starts in the order of ``KINDS``."""
    place = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def mask(texts: pd.Series, entities: pd.Series) -> pd.Series:
    """Texts with every entity replaced by its kind in brackets; overlapping ones become one."""
    out: list[str | None] = []
    for text, spans in zip(texts, entities, strict=True):
        if text is not None and len(spans):
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += text[at : span["start"]], f"[{span['kind']}]"
                at = max(at, span["end"])
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def redact(docs: DataFrame, text: str = "text", **settings: float) -> DataFrame:
    """``docs`` with every entity in the text replaced by its kind, such as ``[email]``."""
    masked = F.pandas_udf(mask, "string")(F.col(f"doc.`{text}`"), F.col("entities")).alias(text)
    found = find(docs, text, **settings)
    return found.select(*(masked if c == text else F.col(f"doc.`{c}`") for c in docs.columns))
