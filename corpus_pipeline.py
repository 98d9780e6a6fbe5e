"""From raw documents to packed training sequences, stage by stage.

Each stage takes the rows its predecessor kept. Every result is written to
the cluster's shared checkpoint folder and read again, so a lost executor
costs one stage at most.

Empty tables give an empty result. Rows that repeat an id are judged each on
their own text, and leave together where a stage decides by id. What happens to
null and empty texts is said with each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontamination, near_duplicates, packing, personal_data, quality_classifier
from stationflow.llm.frames import stored
from stationflow.llm.queries import QUALITY_THRESHOLD, byte_vocabulary, table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones.

    Without words a text scores 0 and is rejected, null texts included. Without labels all documents
    score 0.5 and are rejected.
    """
    model = quality_classifier.train(docs, table(spark, sf_dir, "labels"))
    return quality_classifier.keep_good(docs, model, QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles; texts without words all stay."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage; texts without words have none."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null texts stay null."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens; a text without tokens is one end token."""
    return packing.pack_pieces(packing.token_pieces(docs, byte_vocabulary()))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the tables folder ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
