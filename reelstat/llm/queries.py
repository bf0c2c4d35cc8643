"""Jobs over a corpus: each takes a session and the folder that holds its tables.

``documents``, ``labels``, ``embeddings`` and ``benchmark`` are read as ``<root>/<table>.parquet``.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    importance,
    jaccard_join,
    licenses,
    mixing,
    packing,
    personal_data,
    quality_rules,
    ranked_search,
    secrets,
    sentence_pieces,
    token_counts,
    vector_links,
)
from reelstat.llm.storage import hand_over_texts_in_small_batches


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    hand_over_texts_in_small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: str, field: str, value: str) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long").alias(f"n_{value}")


def _span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """A count for each kind, a digest of the spans of these kinds, and all spans listed."""
    listed = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return [*(_number_of(spans, "kind", kind) for kind in kinds), F.sha2(_listed(listed), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans")]


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with how many are copied examples and how many look live.

    A source is an owner; its documents in one language are a repository.
    """
    repository = F.concat_ws("/", "source", "lang")
    found = secrets.scan(_table(spark, root, "documents"), repository=repository)
    verdicts = [_number_of("secrets", "verdict", verdict) for verdict in ("example", "live")]
    return found.select("doc_id", *_span_columns("secrets", tuple(kind for kind, *_ in secrets.PATTERNS)), *verdicts)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality_rules.judge(_table(spark, root, "documents").select("doc_id", "text", "lang")).select("doc_id", "quality.*")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), model)
    decoded = sentence_pieces.decode(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"), "ids")


def balanced_mix(spark: SparkSession, root: str) -> DataFrame:
    """A corpus of about the same size in which every source has the same share."""
    return mixing.mix(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", *_span_columns("entities", personal_data.KINDS[:-1]))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).drop("text")


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents that importance resampling draws, with their weights."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    drawn = importance.resample(documents, _table(spark, root, "labels"))
    return drawn.select("doc.doc_id", "log_weight", "sampling_key")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses in the text of every document."""
    return licenses.scan(_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    similar = jaccard_join.join_similar(_table(spark, root, "documents"), width=4, percent=85)
    return similar.select("doc_id", "n_shingles", "component_id")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_links.link(_table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    packed = packing.pack(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
