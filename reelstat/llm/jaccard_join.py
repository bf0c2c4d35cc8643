"""Texts with nearly the same word shingles, joined by signature trees.

Every text's shingle set has a signature: a bitmap of its hashed shingles and its size.
Texts that may be alike meet in blocks, and a block's signatures form a tree whose nodes
hold the union of the bitmaps and the range of sizes below them. The tree is walked against
itself, or that of one part of a large block against another's: a pair of nodes bounds the
overlap of any two texts below, and is dropped with all of them if that is too small for
the wanted similarity. What is left is compared exactly.

Blocks come from the smallest shingle hashes. Texts of similarity s share each next smallest
hash with probability s, so two neighbouring ones are soon common to both; the first
``KEYS`` pairs of neighbours serve as keys, and texts with a key in common share a block.
Two texts that share several blocks are compared in the one of the smallest key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouping import Clusters, components, groups
from reelstat.llm.shingles import chunks, rolled, shingle_sets
from reelstat.llm.storage import written

#: Texts of similarity 0.8 have no key in common once in a billion, those of 0.85
#: once in 10^11. Sets of up to 100 shingles or so can't miss each other at all.
KEYS = 32
#: Blocks of more shingles are dealt to parts of about this size, compared in separate steps.
PART = 1 << 19
FANOUT = 8
#: Pairs of tree nodes that are looked at together, which bounds memory.
STEP = 1 << 15
#: Keys by which a block recognises pairs that another one compares. Pairs known by no more
#: than a rarer key are compared twice, which costs time and changes nothing.
OTHER_KEYS = 256


def _bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle's hash, with at least two bits a shingle."""
    width = max(256, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class Level:
    """Nodes of one height: united bitmaps, size ranges, and shingles that share a bit."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray


def signature_tree(bitmaps: list[bytes], sizes: np.ndarray, width: int) -> list[Level]:
    """Levels from single texts up to one root; bitmaps are folded to ``width`` bytes."""
    bits = np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint8).reshape(-1, width)) for b in bitmaps])
    bits = bits.view(np.uint64)
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64))]
    while len(levels[-1].least) > 1:
        low = levels[-1]
        at = np.arange(0, len(low.least), FANOUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(low.bits, at),
                np.minimum.reduceat(low.least, at),
                np.maximum.reduceat(low.most, at),
                np.maximum.reduceat(low.hidden, at),
            )
        )
    return levels


def _possible(p: Level, q: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether any texts below nodes ``i`` and ``j`` can be similar enough, by their largest overlap."""
    overlap = np.bitwise_count(p.bits[i] & q.bits[j]).sum(1, dtype=np.int64) + np.minimum(p.hidden[i], q.hidden[j])
    overlap = np.minimum(overlap, np.minimum(p.most[i], q.most[j]))
    return (100 + percent) * overlap >= percent * (p.least[i] + q.least[j])


def _below(tree: list[Level], height: int, nodes: np.ndarray) -> np.ndarray:
    """Row by row the nodes one level down; a tree that is no higher than that stays where it is."""
    return nodes[:, None] * FANOUT + np.arange(FANOUT) if height < len(tree) else nodes[:, None]


def candidate_pairs(p: list[Level], q: list[Level], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of two trees that may be similar, found by walking down both at once.

    They come in batches. For a tree with itself (``p is q``) each pair comes once.
    """
    root = np.zeros(1, np.int64)
    waiting = [(max(len(p), len(q)) - 1, root, root)]
    while waiting:
        height, i, j = waiting.pop()
        a, b = p[min(height, len(p) - 1)], q[min(height, len(q) - 1)]
        inside = (i < len(a.least)) & (j < len(b.least))
        if p is q:
            inside &= i <= j if height else i < j
        i, j = i[inside], j[inside]
        keep = _possible(a, b, i, j, percent)
        i, j = i[keep], j[keep]
        if not height:
            if len(i):
                yield i, j
            continue
        for at in range(0, len(i), STEP // FANOUT**2):
            some = slice(at, at + STEP // FANOUT**2)
            below = np.broadcast_arrays(_below(p, height, i[some])[:, :, None], _below(q, height, j[some])[:, None, :])
            waiting.append((height - 1, *(x.ravel() for x in below)))


def _shared_before(keys: np.ndarray, key: int) -> np.ndarray:
    """A row of bits for each text: which of the smaller keys that are frequent here it has."""
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    all_keys = np.concatenate(keys)
    smaller = all_keys < key
    _, which, counts = np.unique(all_keys[smaller], return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    frequent = place[which] < OTHER_KEYS
    bits = np.zeros((len(keys), OTHER_KEYS), bool)
    bits[owner[smaller][frequent], place[which][frequent]] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _walk(rows: dict[str, np.ndarray], before: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate pairs of a block that no block before it has, as row numbers in batches."""
    order = np.argsort(rows["n"], kind="stable")
    width = min(map(len, rows["bits"]))
    sides = [order[rows["part"][order] == part] for part in np.unique(rows["part"])]
    trees = [signature_tree([rows["bits"][r] for r in side], rows["n"][side].astype(np.int64), width) for side in sides]
    for i, j in candidate_pairs(trees[0], trees[-1], percent):
        i, j = sides[0][i], sides[-1][j]
        new = ~(before[i] & before[j]).any(1)
        yield i[new], j[new]


def _survivors(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The texts of each block that have a candidate in it."""
    for rows in groups(batches, "block"):
        if len(rows["n"]) > 1 and (rows["within"][0] or len(np.unique(rows["part"])) > 1):
            before = _shared_before(rows["keys"], rows["key"][0])
            near = np.zeros(len(before), bool)
            for i, j in _walk(rows, before, percent):
                near[i] = near[j] = True
            if near.any():
                yield pd.DataFrame({c: rows[c][near] for c in ("block", "node", "part")} | {"before": [b.tobytes() for b in before[near]]})


def _links(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Exact links, as few as connect what is linked within a block."""
    for rows in groups(batches, "block"):
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        rows["n"], rows["bits"] = np.array([len(s) for s in sets]), [_bitmap(s) for s in sets]
        before = np.stack([np.frombuffer(b, np.uint64) for b in rows["before"]])
        clusters, found = Clusters(len(sets)), []
        for some in _walk(rows, before, percent):
            for i, j in zip(*(x.tolist() for x in some), strict=True):
                if clusters.find(i) != clusters.find(j):
                    both = np.concatenate([sets[i], sets[j]])
                    both.sort(kind="stable")
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * shared >= percent * (len(both) - shared):
                        clusters.join(i, j)
                        found.append((i, j))
        if found:
            a, b = np.array(found).T
            yield pd.DataFrame({"a": rows["node"][a], "b": rows["node"][b]})


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Of each text its MD5, the size and MD5 of its shingle set, its keys and bitmap."""
    for batch in batches:
        texts, rows = batch["text"].to_pylist(), []
        for _, held in chunks(texts):
            for text, s in zip(held, shingle_sets(held, width), strict=True):
                whole = hashlib.md5(text).hexdigest()
                if len(s):
                    keys = rolled(s[: KEYS + 1], 2).view(np.int64)
                    rows.append((whole, len(s), hashlib.md5(s.tobytes()).hexdigest(), keys, _bitmap(s)))
                else:
                    rows.append((whole, 0, None, None, None))
        columns = [[*column] for column in zip(*rows, strict=True)] or [[] for _ in range(5)]
        types = (pa.string(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.binary())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "text_key", "n", "node", "keys", "bits"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for _, held in chunks(batch["text"].to_pylist()) for s in shingle_sets(held, width)]
        nodes = [hashlib.md5(s).hexdigest() for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(sets, pa.binary())], ["node", "shingles"])


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``similar_to``, ``text_key``.

    Two documents link if their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id reachable by links, the own one
    included. Words are separated by ASCII white space and ``A-Z`` count as ``a-z``. Fewer
    words than ``width`` are one shingle; texts that are null or have no word link with
    nothing. Rows that repeat an id are documents of their own, so ``similar_to`` names the
    groups apart (null without words) and ``text_key`` (MD5 of the text) the rows. A
    document without an id only links with texts of the same shingles.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key string, n int, node string, keys array<long>, bits binary"
    prints = written(texts.mapInArrow(lambda batches: _fingerprints(batches, width), columns), "fingerprints")
    firsts = prints.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    distinct = written(prints.where("n > 0").select("node", "n", "keys", "bits").dropDuplicates(["node"]), "distinct-fingerprints")

    places = distinct.select("node", "n", F.explode("keys").alias("key"))
    members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    blocks = places.groupBy("key").agg(F.count("*").alias("texts"), F.sum("n").alias("shingles"), *members).where("texts > 1")
    # Keys that the same texts have make one block, that of the smallest.
    blocks = blocks.groupBy("texts", "shingles", "members_1", "members_2").agg(F.min("key").alias("key"))
    parts = F.ceil(F.col("shingles") / PART).cast("int")
    walked = (
        places.drop("n")
        .join(blocks.select("key", parts.alias("parts")), "key")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .select("node", "key", "part", (F.col("low") == F.col("high")).alias("within"), F.xxhash64("key", "low", "high").alias("block"))
        .join(distinct, "node")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(lambda batches: _survivors(batches, percent), "block long, node string, part int, before binary")
    )
    walked = written(walked, "similar-candidates")

    wanted = walked.select("node").distinct().join(firsts, "node")
    sets = (
        texts.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
        .select("text")
        .mapInArrow(lambda batches: _sets(batches, width), "node string, shingles binary")
        .dropDuplicates(["node"])
    )
    links = (
        walked.join(sets, "node")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(lambda batches: _links(batches, percent), "a string, b string")
    )
    reach = components(links, "similar-texts").join(firsts, "node")
    smallest = reach.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reach = reach.join(smallest, "component").select("node", "component", "component_id")
    by_node = firsts.join(reach, "node", "left").select(
        "node", F.coalesce("component", "node").alias("similar_to"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Read back from files, it leaves Spark free to split a text with very many copies.
    by_node = written(by_node, "similar-by-text")
    return (
        prints.select("doc_id", "text_key", "n", "node")
        .join(by_node, "node", "left")
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "similar_to", "text_key")
    )


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of similar texts, that of the smallest id.

    Texts without words are similar to nothing and all stay. For similarity see
    ``join_similar``.
    """
    similar = join_similar(docs, doc_id, text, width, percent).where("similar_to is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    kept = similar.groupBy("similar_to").agg(F.min(row).alias("row")).select("row.kept_id", "row.kept_key")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.md5(F.col(text)).alias("key"))
    wordless = F.coalesce(F.col(f"doc.`{text}`").rlike(r"^[ \t-\r]*$"), F.lit(True))
    chosen = rows.where(~wordless).join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
    return chosen.dropDuplicates(["id", "key"]).union(rows.where(wordless)).select("doc.*")
