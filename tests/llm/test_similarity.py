"""Near-duplicate operators against brute force."""

import random

import numpy as np

from reelstat.llm import jaccard_join, vector_links


def shingles(text, width):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(ids, linked):
    label = dict(enumerate(ids))
    while True:
        before = dict(label)
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
        if label == before:
            return [label[i] for i in range(len(ids))]


def near_copies(seed, groups=12, copies=12):
    """Made-up texts in groups whose members differ by a few words, around the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 20, 60, 150, 400]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def check_join(spark, texts, width, percent, ids=None):
    ids = ids or list(range(len(texts)))
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, node long")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs, width=width, percent=percent).collect())
    sets = [shingles(t, width) for t in texts]
    linked = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    assert found == sorted(zip(ids, map(len, sets), smallest_reachable(ids, linked)))
    return linked


def test_join_finds_every_link(spark):
    texts = near_copies(1) + ["", None, "One", "one", "one two", "ONE  two\n", "a a a a a a a a", "a a a a", "ä b c d e"]
    assert len(check_join(spark, texts, 4, 85)) > 50


def test_join_at_lower_similarity_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", 300)
    texts = near_copies(2)
    assert len(check_join(spark, texts, 5, 80, ids=[i // 2 for i in range(len(texts))])) > 50


def test_join_of_nothing(spark):
    check_join(spark, [], 5, 80)


def test_tree_walk_keeps_every_similar_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[: rng.integers(40, 600)], rng.integers(0, 1 << 63, rng.integers(1, 60), dtype=np.uint64)])) for _ in range(150)]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes)
    bitmaps = [jaccard_join._bitmap(s) for s in sets]
    width = min(map(len, bitmaps))
    similar = {(i, j) for i in range(150) for j in range(150) if i != j and 5 * len(np.intersect1d(sets[i], sets[j])) >= 4 * len(np.union1d(sets[i], sets[j]))}
    tree = jaccard_join.signature_tree([bitmaps[i] for i in order], sizes[order], width)
    i, j = map(np.concatenate, zip(*jaccard_join.candidate_pairs(tree, tree, 80)))
    found = {(int(order[a]), int(order[b])) for a, b in zip(i, j)}
    assert {(i, j) for i, j in similar if (i, j) in found or (j, i) in found} == similar
    assert len(found) < 150 * 149 / 2 / 2
    few = order[:9]
    small = jaccard_join.signature_tree([bitmaps[i] for i in few], sizes[few], width)
    i, j = map(np.concatenate, zip(*jaccard_join.candidate_pairs(small, tree, 80)))
    found = {(int(few[a]), int(order[b])) for a, b in zip(i, j)}
    assert {p for p in similar if p[0] in set(few.tolist())} <= found


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    vectors = [centres[i % 40] + 0.25 * rng.random() * rng.standard_normal(32) for i in range(400)]
    vectors += [vectors[0], vectors[0], 3 * vectors[1], np.zeros(32), np.full(32, np.nan)]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)] + [(500, None, "x"), (501, [], "x"), (502, [None, 1.0], "x"), (503, [1.0, 1.0], "x")]
    found = {r.vec_id: r for r in vector_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors[:403]) / np.linalg.norm(vectors[:403], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert all(found[i].n_links <= linked[i].sum() for i in range(403))
    assert sum(found[i].n_links for i in range(403)) >= 0.97 * linked.sum() > 1000
    assert found[0].n_links >= 2 and found[401].component_id == 0
    for i in (403, 404, 500, 501, 502, 503):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_large_buckets_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 7)
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in 1 + 0.001 * rng.standard_normal(16)]) for i in range(60)]
    found = vector_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}
