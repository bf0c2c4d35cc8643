"""Runs against a comparison of all words at every distance. Texts are made up."""

import random

import numpy as np
import pytest

from reelstat.llm import periodic_runs


def brute_force(words, times, at_least):
    found = set()
    for period in range(1, len(words)):
        start = 0
        for end in range(len(words) - period + 1):
            if end == len(words) - period or words[end] != words[end + period]:
                length = end - start + period
                own = words[start : start + length]
                if length >= max(at_least, times * period) and all(own[q:] != own[:-q] for q in range(1, period)):
                    found.add((start, length, period))
                start = end + 1
    return found


def random_words(rng):
    words = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(1, 60))
    start, period = rng.randrange(len(words)), rng.randint(1, 8)
    for i in range(start + period, min(len(words), start + rng.randint(1, 50))):
        words[i] = words[i - period]
    return words


def test_lyndon_words_end_before_the_next_smaller_suffix():
    rng = random.Random(1)
    for _ in range(500):
        words = np.unique(random_words(rng), return_inverse=True)[1].tolist()
        ends = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) for i in range(len(words))]
        assert periodic_runs.lyndon_lengths(words) == [end - i for i, end in enumerate(ends)]


@pytest.mark.parametrize(("times", "at_least"), [(4, 6), (3, 3), (2, 7)])
def test_runs_and_collapsed_text_equal_brute_force(spark, times, at_least):
    rng = random.Random(times)
    texts = [random_words(rng) for _ in range(300)]
    texts += [["tick", "tock"] * 4000, list("ab") * 9 + list("abc") * 9, list("aabaab") * 8]
    docs = spark.createDataFrame([(i, " \n".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.find(docs, times=times, at_least=at_least).collect():
        words = texts[row.doc_id]
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, 8000, 2)] and row.collapsed == "tick tock"
            continue
        wanted = sorted(brute_force(words, times, at_least), key=lambda r: (r[0], r[2]))
        assert [(r.start, r.length, r.period) for r in row.runs] == wanted
        dropped = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    rows = [(1, None, "r"), (1, None, "r"), (2, "", None), (None, "  no\x1cbreak A a A a A a A a ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = periodic_runs.find(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted((r.collapsed, [tuple(x) for x in r.runs]) for r in found.collect()) == [("", []), ("", []), ("", []), ("no\x1cbreak A a", [(1, 8, 2)])]
    assert periodic_runs.find(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find(docs, times=1)
