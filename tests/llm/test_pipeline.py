"""The corpus pipeline on real tables and on odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from reelstat.llm import jaccard_join


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    root = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        if name != "encode":
            assert result.columns == docs.columns
            assert dict(result.dtypes) == dict(docs.dtypes)
        result = result.cache()
        n = result.count()
        if name in ("quality", "near duplicates"):
            assert 0.5 * docs.count() < n < docs.count()
        if name == "personal data":
            assert result.where(F.col("text").rlike("[a-z0-9]@[a-z0-9]+[.]")).isEmpty()
        docs = result
    assert docs.where("n_ids = 0 and source is not null").count() <= 20


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text), (1, text.upper()), (1, text.upper()), (2, "other words"), (2, "more"), (None, None), (None, None), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("k"))
    kept = sorted(jaccard_join.keep_one(docs).collect(), key=str)
    wanted = [(1, text.upper()), (2, "more"), (2, "other words"), (4, " "), (None, None), (None, None)]
    assert [tuple(r) for r in kept] == sorted(((*r, "k") for r in wanted), key=lambda r: str(spark.createDataFrame([r], docs.schema).first()))
