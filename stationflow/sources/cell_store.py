"""A cell table with versions, stored as Parquet.

Layout under the store folder::

    runs/ts=<ts>/        cells of the run stamped ``ts``
    bases/cutoff=<ts>/   the table's whole content from runs before ``cutoff``

Readers take the base with the greatest cutoff that is complete, and the runs
stamped at its cutoff or later. A compaction announces its cutoff first, then reads
what lies below it and writes the next base. A run below an announced cutoff would be lost, so
:func:`append_cells` refuses it, before and after writing; it needs a newer ``ts``.

Every folder is versioned (see :mod:`stationflow.sources.versions`): a run or
compaction that stopped and is repeated leaves one full copy. Nothing is ever deleted.
Rows are range-partitioned and sorted by ``row_key``, so Parquet statistics
let prefix and range scans skip most files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators.cells import FROM_RUN
from stationflow.sources import paths, versions


class CellStoreMissing(FileNotFoundError):
    """The cell table has not been created."""


class RunTooOld(ValueError):
    """The run's ``ts`` lies below a compaction's cutoff; the run must be written again with a newer one."""


def _base(store: str, cutoff: int) -> str:
    return f"{store}/bases/cutoff={cutoff}"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in paths.child_dirs(spark, folder))


def _layout(cells: DataFrame, range_partitioned: bool) -> DataFrame:
    out = cells.select(*schemas.CELLS.fieldNames()).to(schemas.CELLS)
    if not range_partitioned:
        out = out.repartitionByRange(F.col("row_key"))
    return out.sortWithinPartitions("row_key", "family", "qualifier", "ts")


def create_cell_store(spark: SparkSession, store: str, initial: DataFrame) -> str:
    """Create a store whose first base holds the ``initial`` cell versions."""
    if _numbers(spark, f"{store}/bases"):
        raise FileExistsError(f"a cell table already exists at {store}")
    versions.write_version(_layout(initial, False), _base(store, 0))
    return store


def current_cutoff(spark: SparkSession, store: str) -> int:
    """Cutoff of the newest complete base; raises :class:`CellStoreMissing` if there is none."""
    for cutoff in reversed(_numbers(spark, f"{store}/bases")):
        if versions.latest_version(spark, _base(store, cutoff)) is not None:
            return cutoff
    raise CellStoreMissing(f"no cell table at {store}")


def _read(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The current base and the complete runs since its cutoff; ``from_run`` marks the latter."""
    cutoff = current_cutoff(spark, store)
    read = spark.read.schema(schemas.CELLS).parquet
    stored = read(versions.latest_version(spark, _base(store, cutoff))).withColumn(FROM_RUN, F.lit(False))
    written = versions.latest_versions(spark, f"{store}/runs", "ts=*").items()
    runs = [path for name, path in written if cutoff <= int(name.split("=")[1]) < (before or float("inf"))]
    return stored.unionByName(read(*runs).withColumn(FROM_RUN, F.lit(True))) if runs else stored


def read_cell_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version that readers see.

    ``from_run`` marks those written since the last compaction. At equal
    ``ts`` they are newer than the compacted ones, and
    :func:`stationflow.operators.cells.current_view` prefers them.
    """
    return _read(spark, store)


def newest_ts(spark: SparkSession, store: str) -> int:
    """The greatest version time stored so far; 0 for an empty store. Scans the base and lists all runs."""
    base = versions.latest_version(spark, _base(store, current_cutoff(spark, store)))
    stored = spark.read.schema(schemas.CELLS).parquet(base).agg(F.max("ts")).first()[0]
    return max(stored or 0, *_numbers(spark, f"{store}/runs"), *_numbers(spark, f"{store}/bases"))


def append_cells(spark: SparkSession, store: str, cells: DataFrame, ts: int, range_partitioned: bool = False) -> str:
    """Add one run's cells and return the folder written; raises :class:`RunTooOld` if ``ts`` is below a cutoff.

    A rerun with the same ``ts`` replaces the earlier attempt for readers.
    ``range_partitioned`` says the cells already come range-partitioned by
    ``row_key`` (as :func:`stationflow.operators.cells.cells_for_store`
    makes them), so no second shuffle is needed for the file layout.
    """

    def check() -> None:
        current_cutoff(spark, store)
        if ts < _numbers(spark, f"{store}/bases")[-1]:
            raise RunTooOld(f"a compaction has closed the time {ts}; write the run again with a newer one")

    check()
    written = versions.write_version(_layout(cells, range_partitioned), f"{store}/runs/ts={int(ts)}")
    check()
    return written


def compact_cells(
    spark: SparkSession, store: str, compact: Callable[[DataFrame], DataFrame], range_partitioned: bool = False
) -> str:
    """Write ``compact(versions of all runs so far)`` as the next base; readers switch once it is complete."""
    cutoff = max([current_cutoff(spark, store), *(ts + 1 for ts in _numbers(spark, f"{store}/runs"))])
    paths.mark(spark, f"{_base(store, cutoff)}/announced")
    return versions.write_version(_layout(compact(_read(spark, store, cutoff)), range_partitioned), _base(store, cutoff))


def stale_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders that readers no longer take, for an operator's retention job: older bases, and runs that the current one holds."""
    cutoff = current_cutoff(spark, store)
    bases = [_base(store, c) for c in _numbers(spark, f"{store}/bases") if c <= cutoff]
    runs = {ts: f"{store}/runs/ts={ts}" for ts in _numbers(spark, f"{store}/runs")}
    live = [bases.pop(), *(run for ts, run in runs.items() if ts >= cutoff)]
    held = [run for ts, run in runs.items() if ts < cutoff]
    return [*bases, *held, *(old for folder in live for old in versions.stale_versions(spark, folder))]
