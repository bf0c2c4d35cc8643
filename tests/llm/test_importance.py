"""Importance resampling of texts that are made up for the test."""

import logging
import random

from reelstat.llm import importance


def test_random_letters_laid_out_like_prose_are_dropped(spark, caplog):
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))

    words = [word() for _ in range(200)]
    rows = [(i, " ".join(rng.choice(words) if i % 2 else word() for _ in range(150))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    with caplog.at_level(logging.INFO, importance.__name__):
        drawn = {r.doc.doc_id for r in importance.resample(docs, labels).collect()}
    assert drawn == set(range(1, 200, 2))
    assert "good 10 of 10, bad 10 of 10" in caplog.text
