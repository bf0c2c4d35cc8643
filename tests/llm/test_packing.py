"""Packing against exhaustive search and the tokenizer library. Texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstat.llm import packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(sizes, capacity):
    """The least number of sequences, from the best way to fill them with each subset."""
    best = [(0, capacity)] + [(len(sizes) + 1, 0)] * (2 ** len(sizes) - 1)
    for subset, (number, used) in enumerate(best):
        for i, size in enumerate(sizes):
            if not subset >> i & 1:
                fuller = (number, used + size) if used + size <= capacity else (number + 1, size)
                best[subset | 1 << i] = min(best[subset | 1 << i], fuller)
    return best[-1][0]


def test_reduction_keeps_a_best_packing():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([6, 10, 13, 20])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]
        stock = packing.Stock([sizes.count(s) for s in range(capacity + 1)])
        placed = sum(times for _, times in packing.reduce(stock, capacity))
        left = [s for s, n in enumerate(stock.counts) for _ in range(n)]
        assert placed + fewest(left, capacity) == fewest(sizes, capacity), sizes


def test_large_stock_needs_hardly_more_than_its_tokens():
    counts = np.random.default_rng(5).poisson(1000, 1025).tolist()
    plan = packing.Plan([0, *counts[1:]], 1024)
    assert plan.sequences <= 1.0005 * sum(size * n for size, n in enumerate(counts)) / 1024


def unpacked(rows, capacity):
    """Ids by document, after checking that sequences have no gaps, and the lengths of their pieces."""
    documents, places = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= capacity
    by_start = {}
    for r in rows:
        by_start.setdefault(r.doc_id, []).append(r)
    for own in by_start.values():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == capacity for r in own[1:]) and [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        documents[tuple(np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist())] += 1
    return documents


def test_ids_equal_the_library_wherever_texts_are_cut():
    rng = random.Random(4)
    parts = [*map(chr, range(128)), "'s", "'ll", "é", "²", "…", "\xa0", "\x85", "\u2003", "\u3000", "日本", "<|endoftext|>", "<|end", *"  \n\nabT7" * 4]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)]
    encoder = packing.TokenEncoder(MODEL)
    wanted = [e.ids for e in Tokenizer.from_file(MODEL).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == wanted


def test_a_word_is_encoded_once_whatever_follows_it(monkeypatch):
    encoder, encoded = packing.TokenEncoder(MODEL), []
    pack = encoder._pack
    monkeypatch.setattr(encoder, "_pack", lambda texts: encoded.extend(texts) or pack(texts))
    encoder.encode(["a word! a word? a word; a word) a word", "a word's a word"])
    encoder.encode(["a word: a word"])
    assert sorted(encoded) == sorted(["a", " a", " word", "!", "?", ";", ")", "'s", ":"])


@pytest.mark.parametrize("capacity", [7, 64])
def test_documents_come_back_from_their_sequences(spark, capacity):
    rng = random.Random(8)
    words = ["the", "the,", "don't.", "x².", "...", "don't", "über", "<|endoftext|>", "   ", "\n\n", "\x1c", "日本語", "x1y22"]
    texts = [None, "", *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(100)), "longer " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    packed = packing.pack(rows, MODEL, capacity, end_id=2)
    library = Tokenizer.from_file(MODEL)
    wanted = Counter((*library.encode(t or "", add_special_tokens=False).ids, 2) for t in texts)
    found = packed.collect()
    assert unpacked(found, capacity) == wanted
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in found)
    assert sum(map(len, whole.values())) == sum(len(r.ids) for r in found)


def test_odd_rows(spark):
    rows = [(1, "same words", "x"), (1, "same words", "x"), (None, None, None), (7, "", "y")]
    docs = spark.createDataFrame(rows, "name long, body string, ids string")
    found = packing.pack(docs, MODEL, doc_id="name", text="body").collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == [(0, 1), (1, 3), (1, 3), (7, 1)]
    assert sorted(r.offset for r in found) == [0, *sorted(r.offset for r in found)[1:]] and len({r.sequence_id for r in found}) == 1
    assert packing.pack(docs.limit(0), MODEL, doc_id="name", text="body").count() == 0
