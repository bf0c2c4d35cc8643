"""Quality verdicts of texts that are made up for the test."""

import random
import re

from reelstat.llm import quality_rules


def test_a_rare_language_is_judged_like_any_other(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]

    def prose():
        return " ".join(rng.choices(words, k=150))

    rare = [(i, prose(), "rare") for i in range(9)] + [(9, prose().upper(), "rare")]
    common = [(100 + i, " ".join(rng.choices(words, k=100_000)), "common") for i in range(20)]
    alone, beside = (
        {r.doc_id: r.quality for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
        for rows in (rare, [*rare, *common, (200, prose(), None), (201, None, "empty")])
    )
    assert [i for i in range(10) if not beside[i].kept] == [9]
    assert all(alone[i] == beside[i] for i in range(10))
    assert beside[200].class_distance is None and beside[200].kept
    assert beside[201].class_distance is None and not beside[201].kept


def counts(text):
    """The statistics of a text, worked out word by word and line by line."""
    lines, seen, repeated_lines = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(repeated), failed


def test_counts_and_clashing_columns(spark):
    rng = random.Random(9)
    parts = ["a", "b", "é", "日本", "#x", "<b>", "\x1c", "c|", "long-word"]
    texts = ["".join(rng.choice(parts[: rng.randint(2, 9)]) + rng.choice("  \n\t") for _ in range(rng.randrange(150))) for _ in range(150)]
    rows = [(i, text, "en", "kept", "kept", 0) for i, text in enumerate([None, "", "a\na\n \n \na", *texts])]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, _language string, _usual string, Quality int")
    judged = quality_rules.judge(docs)
    assert judged.columns == ["doc_id", "text", "lang", "_language", "_usual", "quality"]
    found = judged.collect()
    assert len(found) == 2 * len(rows) and all(r["_language"] == r["_usual"] == "kept" for r in found)
    for row in found:
        assert tuple(row.quality)[:6] == counts(row.text), repr(row.text)
    assert quality_rules.judge(docs.limit(0)).count() == 0
