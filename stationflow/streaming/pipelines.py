"""Structured Streaming versions of the daily job.

Readings (and catalog deliveries) arrive as files in a landing folder. Each
stream keeps its progress in a checkpoint folder and writes every
micro-batch as a new version of its own ``batch_id=<n>`` folder (see
:mod:`stationflow.sources.versions`); readers take the newest committed
version of each batch, so a batch replayed after a stop supersedes its
earlier attempt: nothing is lost or counted twice, and nothing is deleted. Late readings are ordinary rows here; no watermark drops
them, because every stream either keeps no state or keeps a fixed-size one
(a global minimum and maximum).

The station lookup is a batch table fixed for the run: it is stored beside
the checkpoint at the first start (:class:`FixedLookup`) and joined to each
micro-batch, broadcast when its measured size allows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.operators import cells as cell_ops
from stationflow.operators.enrichment import with_place
from stationflow.operators.geo import filter_box
from stationflow.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, estimated_bytes, lookup_join
from stationflow.operators.observations import observation_validation, type_observations
from stationflow.operators.report import to_report
from stationflow.operators.stations import with_line_status
from stationflow.sources import cell_store, paths, versions

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int, schema=None) -> None:
    """Write one micro-batch's rows as a new version of that batch's folder."""
    versions.write_version(df, batch_path(table, batch_id), schema)


def batch_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch id to the newest committed version folder of that batch."""
    found = versions.latest_versions(spark, table, f"{BATCH_COLUMN}=*")
    return {int(name.split("=")[1]): path for name, path in found.items()}


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows a stream wrote to ``table``: the newest committed version of every batch."""
    folders = batch_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[folders[b] for b in sorted(folders)])


def read_state(spark: SparkSession, table: str, batch_id: int, schema) -> DataFrame:
    """What a stream kept after ``batch_id``, or after the last batch before it; nothing before the first one.

    A batch that replaces its state writes it beside its own number and reads
    that of the batch before, so a replayed batch ends with the same state.
    """
    path = versions.latest_version(spark, batch_path(table, batch_id)) if batch_id >= 0 else None
    if path is None:
        earlier = {b: p for b, p in batch_folders(spark, table).items() if b <= batch_id}
        if not earlier:
            return spark.createDataFrame([], schema)
        path = earlier[max(earlier)]
    return spark.read.schema(schema).parquet(path)


def start(stream: DataFrame, checkpoint: str, handler, available_now: bool, output_mode: str = "append"):
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class FixedLookup:
    """The stream's lookup, stored beside its checkpoint at the first start and reused after every restart.

    So every micro-batch, before and after a stop, sees the same station
    records even if the catalog changes meanwhile. Its size is measured once;
    each micro-batch joins it with :func:`lookup_join`, which broadcasts it
    when that size allows and salts hot keys otherwise.
    """

    def __init__(self, lookup: DataFrame, checkpoint: str, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES):
        spark = lookup.sparkSession
        stored_at = f"{checkpoint}-lookup"
        if versions.latest_version(spark, stored_at) is None:
            versions.write_version(lookup, stored_at)
        self.table = versions.read_latest(spark, stored_at)
        self.size = estimated_bytes(self.table)
        self.max_broadcast_bytes = max_broadcast_bytes

    def join(self, facts: DataFrame, how: str = "inner", columns=None, place: bool = False) -> DataFrame:
        side = self.table.select(*columns) if columns else self.table
        if place:
            side = with_place(side)
        if facts.isStreaming:
            # A stream-static join inside the streaming plan: no sampling action is possible here.
            small = self.size <= self.max_broadcast_bytes
            return facts.join(F.broadcast(side) if small else side, "station_id", how)
        return lookup_join(
            facts, side, "station_id", how, max_broadcast_bytes=self.max_broadcast_bytes, size_bound=self.size
        )


def enrichment_stream(
    readings: DataFrame,
    lookup: DataFrame,
    report_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> StreamingQuery:
    """Append report rows for arriving readings; quarantine the ones that cannot be typed."""
    stations = FixedLookup(lookup, checkpoint, max_broadcast_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(observation_validation(batch), quarantine_table, batch_id, schemas.QUARANTINE)
        typed = type_observations(batch, on_error="drop")
        enriched = stations.join(typed)
        write_batch(to_report(enriched), report_table, batch_id, schemas.REPORT)

    return start(readings, checkpoint, handle, available_now)


def unmatched_stream(
    readings: DataFrame,
    lookup: DataFrame,
    unmatched_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> StreamingQuery:
    """Append arriving typed readings whose station the lookup does not know."""
    stations = FixedLookup(lookup, checkpoint, max_broadcast_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_observations(batch, on_error="drop")
        unmatched = stations.join(typed, "left_anti", columns=["station_id"])
        write_batch(unmatched, unmatched_table, batch_id, schemas.OBSERVATIONS)

    return start(readings, checkpoint, handle, available_now)


def extremes_stream(
    readings: DataFrame,
    lookup: DataFrame,
    extremes_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> StreamingQuery:
    """Keep the New York box extremes up to date; publish a snapshot after each batch.

    The running minimum and maximum live in the streaming state store
    (two values, whatever the input size), so a restart resumes from the
    checkpoint without counting a reading twice. Only the few stations in the
    box are joined.
    """
    stations = FixedLookup(filter_box(lookup), checkpoint, max_broadcast_bytes)
    typed = type_observations(readings, on_error="drop")
    running = stations.join(typed).agg(
        F.min("mean_temp").cast("double").alias("min_temp"), F.max("mean_temp").cast("double").alias("max_temp")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, extremes_table, batch_id, EXTREMES)

    return start(running, checkpoint, handle, available_now, output_mode="complete")


EXTREMES = T.StructType([T.StructField("min_temp", T.DoubleType()), T.StructField("max_temp", T.DoubleType())])


def extremes_snapshots(spark: SparkSession, extremes_table: str) -> list[tuple[int, DataFrame]]:
    """Every published snapshot of :func:`extremes_stream`, by batch id (one row each)."""
    folders = batch_folders(spark, extremes_table)
    return [(b, spark.read.schema(EXTREMES).parquet(folders[b])) for b in sorted(folders)]


def current_extremes(spark: SparkSession, extremes_table: str) -> DataFrame:
    """The latest published snapshot of :func:`extremes_stream` (one row); only its own folder is opened."""
    prefix = f"{BATCH_COLUMN}="
    batches = sorted((int(n[len(prefix) :]) for n in paths.child_dirs(spark, extremes_table) if n.startswith(prefix)), reverse=True)
    for batch_id in batches:
        latest = versions.latest_version(spark, batch_path(extremes_table, batch_id))
        if latest is not None:
            return spark.read.schema(EXTREMES).parquet(latest)
    return spark.createDataFrame([(None, None)], EXTREMES)


def _batch_ts(spark: SparkSession, store: str, checkpoint: str, batch_id: int, known: dict[str, int], above: int = -1) -> int:
    """Cell time of one micro-batch, greater than ``above`` and than every time stored when the batch first runs.

    It is kept beside the checkpoint before any cell is written, so a
    replayed batch reuses it. The store is looked through once; ``known``
    then carries the newest time from batch to batch.
    """
    marker = f"{checkpoint}-run-ts/{BATCH_COLUMN}={batch_id}"
    kept = versions.latest_version(spark, marker)
    ts = int(spark.read.parquet(kept).first()["ts"]) if kept else -1
    if ts <= above:
        if "newest" not in known:
            known["newest"] = cell_store.newest_ts(spark, store)
        ts = max(int(time.time() * 1000), known["newest"] + 1, above + 1)
        versions.write_version(spark.createDataFrame([(ts,)], "ts long"), marker)
    known["newest"] = max(ts, known.get("newest", ts))
    return ts


def cell_upsert_stream(
    spark: SparkSession,
    readings: DataFrame,
    lookup: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> StreamingQuery:
    """Merge cells of arriving enriched readings into the cell store, one run time per batch.

    Other writers may add runs meanwhile; while the stream runs, their times must
    not lie in the future. A batch whose time a compaction closes is written again under a newer one.
    """
    known_ts = {"newest": cell_store.newest_ts(spark, store)}
    stations = FixedLookup(lookup, checkpoint, max_broadcast_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_observations(batch, on_error="drop")
        keyed = cell_ops.with_row_key(stations.join(typed, place=True))
        closed = -1
        while True:
            ts = _batch_ts(spark, store, checkpoint, int(batch_id), known_ts, closed)
            try:
                cell_store.append_cells(spark, store, cell_ops.cells_for_store(keyed, ts), ts, range_partitioned=True)
                return
            except cell_store.RunTooOld:
                closed = ts

    return start(readings, checkpoint, handle, available_now)


def station_lines_stream(
    lines: DataFrame, stations_table: str, rejected_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse catalog deliveries as they arrive; rejected lines go to a side table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = with_line_status(batch)
        ok = status.where(F.col("status") == "ok").select("station_id", "name", "lat", "lon")
        rejected = status.where(~F.col("status").isin("ok", "header")).select(
            "value", F.col("status").alias("reason")
        )
        write_batch(ok, stations_table, batch_id, schemas.STATIONS)
        write_batch(rejected, rejected_table, batch_id, schemas.REJECTED_LINES)

    return start(lines, checkpoint, handle, available_now)

