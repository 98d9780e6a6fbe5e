"""Labelled documents for fitting small models: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_half(doc_id: Column, folds: int = 4, held_out: int = 2) -> Column:
    """True for documents a model may learn from: all whose id does not hash to the ``held_out`` fold."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) != held_out


def training_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """``(chosen, label)`` of every labelled training document. Null ids and labels are left out, and an id labelled both ways counts as 0."""
    return (
        labels.select(F.col(id_col).alias("chosen"), F.col(label_col).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & training_half(F.col("chosen")))
        .groupBy("chosen")
        .agg(F.min("label").alias("label"))
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """Labelled training documents with their ``label`` (0 or 1), at most ``max_rows`` of each label.

    The choice depends on a hash of the id, so it is the same in every run
    and for any partitioning. Only the chosen ids are broadcast, and
    ``max_rows`` bounds them.
    """
    clean = training_labels(labels, label_col, id_col)
    order = F.xxhash64("chosen")
    chosen = clean.where("label = 0").orderBy(order, "chosen").limit(max_rows).unionAll(
        clean.where("label = 1").orderBy(order, "chosen").limit(max_rows)
    )
    return documents.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen")).drop("chosen")
