"""The corpus operators applied to the whole tables of a folder (``<folder>/<name>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page, token piece or rendered dialogue. Spans are summed up as counts, as text
and as a hash, so that results of two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    decontamination,
    licences,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    perspectives,
    quality_classifier,
    rule_forest,
    secrets,
    vector_groups,
)
from stationflow.llm.frames import spans_text
from stationflow.llm.learning import training_half

QUALITY_THRESHOLD = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_vocabulary() -> str:
    """Rank file of the byte-level tokenizer in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of ``kinds``, a hash of their spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        *(c for c in found.columns if c not in ("doc_id", "spans")),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; a document's source owns it, and each document is a repository."""
    return _span_digest(secrets.find_secrets(table(spark, tables_dir, "documents")), secrets.KINDS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    return _span_digest(found, ("email", "ip", "card", "phone"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return rule_forest.judge_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue rendered for training, once per participant."""
    return perspectives.render_perspectives(table(spark, tables_dir, "conversations"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    documents = table(spark, tables_dir, "documents")
    return licences.find_licences(documents, licences.train(documents))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out quarter."""
    documents = table(spark, tables_dir, "documents")
    model = quality_classifier.train(documents, table(spark, tables_dir, "labels"))
    predicted: Column = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return quality_classifier.score_documents(documents, model).select(
        "doc_id", (~training_half(F.col("doc_id"))).alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), byte_vocabulary())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the benchmark items found."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.9 or more."""
    return vector_groups.group_similar_vectors(table(spark, tables_dir, "embeddings"))
