"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the stage before kept. Its result is written to the
shared folder, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import importance, jaccard_join, mixing, personal_data, sentence_pieces
from reelstat.llm.queries import tokenizer_file
from reelstat.llm.storage import hand_over_texts_in_small_batches, written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    hand_over_texts_in_small_batches(spark)
    return importance.resample(docs, labels).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    hand_over_texts_in_small_batches(spark)
    return jaccard_join.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    hand_over_texts_in_small_batches(spark)
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that all sources have the same share, in random order."""
    return mixing.mix(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every document into piece ids."""
    hand_over_texts_in_small_batches(spark)
    encoded = sentence_pieces.encode(docs.select("doc_id", "source", "text"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_ids"), "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", balance_sources),
    ("encode", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
