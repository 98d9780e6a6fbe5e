"""Keep one whole record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()) -> DataFrame:
    """One row per key: the one with the greatest ``(*order_by, *payload)``.

    The record is chosen as a whole, never column by column, so values of
    different input rows are never mixed. The winner depends only on the
    data, not on partitioning or arrival order, so reruns agree.

    Planned as ``max(struct(...))`` with a partial aggregate before the
    shuffle: each map task ships at most one row per key, so a key holding a
    large share of all rows (a placeholder id) costs no more in the shuffle
    than any other key.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering = [
        (c if isinstance(c, Column) else F.col(c)).alias(f"_order{i}") for i, c in enumerate(order_by)
    ]
    best = F.max(F.struct(*ordering, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best." + c).alias(c) for c in payload])
