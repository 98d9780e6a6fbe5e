"""Alarms for stations that stop reporting, kept up to date while reports arrive.

The state is one row per station and unbroken spell of reports. Spells are
merged when a late report closes the gap between them, so the result does not
depend on how the feed is cut into batches or in which order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.streaming.pipelines import read_batches, read_state, start, write_batch

LIMIT_MS = 14 * 24 * 60 * 60 * 1000
STATION = ("station_number", "wban_number")
_LONG = lambda name: T.StructField(name, T.LongType())
SPELLS = T.StructType([*map(_LONG, STATION), _LONG("first"), _LONG("last")])
# ``raised`` is false where a late report withdraws an alarm.
ALARMS = T.StructType([*map(_LONG, STATION), _LONG("silent_since"), _LONG("alarm_at"), T.StructField("raised", T.BooleanType())])


def merged_spells(spells: DataFrame, limit: int) -> DataFrame:
    """Spells of one station joined where no more than ``limit`` lies between them.

    Reports without a station number belong to no station; one row keeps their last time.
    """
    nobody = spells.where("station_number is null").agg(F.max("last").alias("last")).where("last is not null")
    in_order = Window.partitionBy(*STATION).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > F.col("reached") + limit, F.lit(True)).cast("int")
    return (
        spells.where("station_number is not null")
        .withColumn("reached", reached)
        .withColumn("spell", F.sum(opens).over(in_order))
        .groupBy(*STATION, "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("spell")
        .unionByName(nobody.select(*(F.lit(None).cast("bigint").alias(c) for c in STATION), F.col("last").alias("first"), "last"))
    )


def due_alarms(spells: DataFrame, limit: int) -> DataFrame:
    """Spells that ended more than ``limit`` before the last report of any kind."""
    clock = spells.agg(F.max("last").alias("now"))
    return (
        spells.where("station_number is not null")
        .join(F.broadcast(clock), F.col("now") > F.col("last") + limit)
        .select(*STATION, F.col("last").alias("silent_since"), (F.col("last") + limit).alias("alarm_at"))
    )


def silent_station_alarms(
    feed: DataFrame, alarms_table: str, state_table: str, checkpoint: str, limit: int = LIMIT_MS, available_now: bool = True
) -> StreamingQuery:
    """Raise an alarm once a station has sent no report for ``limit`` milliseconds of the feed's own time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_state(spark, state_table, int(batch_id) - 1, SPELLS)
        arrived = batch.groupBy(*STATION, F.col("received_at").alias("first")).agg(F.max("received_at").alias("last"))
        write_batch(merged_spells(before.unionByName(arrived), limit), state_table, batch_id, SPELLS)
        old, new = due_alarms(before, limit), due_alarms(read_state(spark, state_table, int(batch_id), SPELLS), limit)
        raised = new.exceptAll(old).withColumn("raised", F.lit(True))
        write_batch(raised.unionByName(old.exceptAll(new).withColumn("raised", F.lit(False))), alarms_table, batch_id, ALARMS)

    return start(feed, checkpoint, handle, available_now)


def current_alarms(spark: SparkSession, alarms_table: str) -> DataFrame:
    """Alarms raised and not withdrawn."""
    balance = F.sum(F.when(F.col("raised"), 1).otherwise(-1)).alias("raised")
    columns = ALARMS.fieldNames()[:-1]
    return read_batches(spark, alarms_table, ALARMS).groupBy(*columns).agg(balance).where("raised > 0").select(*columns)
