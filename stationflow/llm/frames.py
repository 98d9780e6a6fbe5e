"""Shared helpers of the corpus operators: Arrow-batched mapping, stored tables, span text."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.sources.paths import new_run_dir

SPANS = "array<struct<kind:string,start:int,end:int>>"

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<binary>": pa.list_(pa.binary()),
    "array<string>": pa.list_(pa.string()),
    SPANS: pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
}


def map_batches(df: DataFrame, function: Callable[..., tuple], schema: Mapping[str, str]) -> DataFrame:
    """Map Arrow batches: ``function`` takes one list per input column and returns one per output column.

    ``schema`` maps output names to SQL types. The function may return more
    or fewer rows than it was given.
    """
    arrow = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in schema.items()])

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                columns = function(*(column.to_pylist() for column in batch.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow
                )

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in schema.items()))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and
    expensive Python work runs once however often its result is used.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
