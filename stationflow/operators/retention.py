"""Which folders of the cell tables an operator may remove, from a listing of them. Nothing is removed here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.joins import lookup_join

FOLDER_COLUMNS = ("folder_id", "store_id", "kind", "created_at", "bytes")


def removable_folders(folders: DataFrame, **join_options) -> DataFrame:
    """Generations older than their table's current one, and runs that a committed generation holds.

    The current generation is the newest committed one. Runs that landed
    during a compaction are in no generation yet and are never listed.
    """
    generations = folders.where(F.col("kind") == "generation")
    committed = generations.where(F.col("committed_at").isNotNull())
    current = committed.groupBy("store_id").agg(F.max("folder_id").alias("current"))
    old = lookup_join(generations.select(*FOLDER_COLUMNS), current, "store_id", **join_options).where("folder_id < current")
    holders = committed.select(F.col("folder_id").alias("merged_into"), F.col("store_id").alias("holder"))
    runs = folders.where(F.col("kind") == "run").select(*FOLDER_COLUMNS, "merged_into")
    merged = lookup_join(runs, holders, "merged_into", **join_options).where("store_id = holder")
    return old.select(*FOLDER_COLUMNS).unionByName(merged.select(*FOLDER_COLUMNS))
