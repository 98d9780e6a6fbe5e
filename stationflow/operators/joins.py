"""Many-to-one lookup join with a size-checked broadcast and a salted fallback.

The station lookup is small in practice, so the fast plan broadcasts it and
the observations never shuffle. That is only safe while the lookup has a
known size, so the size is measured first (one aggregate over the lookup
side). Above the limit the join becomes a shuffle join in which the keys
that carry a large share of the fact rows are salted: their fact rows are
spread over several buckets and the matching lookup rows are copied into
each bucket, so no single task receives a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated lookup size (bytes) that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 1024 * 1024 * 1024
# A key is hot when it holds at least this share of the sampled fact rows.
DEFAULT_HOT_SHARE = 0.01
# Fraction of fact rows sampled to find hot keys.
DEFAULT_SAMPLE_FRACTION = 0.01
# Buckets a hot key's fact rows are spread over.
DEFAULT_SALT_BUCKETS = 64

_ROW_OVERHEAD_BYTES = 64
_SALT = "_salt"


def estimated_bytes(df: DataFrame) -> int:
    """Upper-bound estimate of a DataFrame's size as a broadcast hash relation, by one aggregate pass.

    Strings count their UTF-8 bytes twice (the key is stored again beside
    the row) plus padding; every other field counts its 8-byte slot; each
    row adds a fixed allowance for its header and the hash map's entry.
    """
    parts: list[Column] = [F.lit(_ROW_OVERHEAD_BYTES)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) * F.lit(2) + F.lit(16))
        else:
            parts.append(F.lit(8))
    row_bytes = parts[0]
    for p in parts[1:]:
        row_bytes = row_bytes + p
    total = df.select(F.sum(row_bytes.cast("long")).alias("bytes")).first()["bytes"]
    return int(total or 0)


def hot_keys(
    facts: DataFrame,
    key: str,
    share: float = DEFAULT_HOT_SHARE,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 17,
) -> list:
    """Keys holding at least ``share`` of a sample of ``facts``.

    At most ``1 / share`` keys can qualify, so the list brought to the
    driver is bounded no matter how large the input is.
    """
    limit = int(1 / share) + 1
    # A rollup counts every key and the whole sample in one pass; the whole comes first.
    rows = (
        facts.select(key)
        .sample(fraction=fraction, seed=seed)
        .rollup(key)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("whole"))
        .orderBy(F.col("n").desc())
        .limit(limit + 2)
        .collect()
    )
    total = max((r["n"] for r in rows if r["whole"]), default=0)
    return [r[key] for r in rows if not r["whole"] and r[key] is not None and r["n"] >= share * total]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot: Iterable,
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Shuffle join on ``(key, salt)`` where only the ``hot`` keys are salted.

    A fact row of a hot key takes a salt from a hash of its own values, so
    reruns place it in the same bucket; the lookup rows of hot keys are
    copied once per bucket. Cold keys keep salt 0 and join as usual. Fact rows
    without a key match nothing and are spread too.
    """
    is_hot = F.col(key).isin(list(hot))
    fact_salt = F.when(F.col(key).isNull() | is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(buckets))).otherwise(
        F.lit(0)
    )
    lookup_salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_facts = facts.withColumn(_SALT, fact_salt.cast("int"))
    salted_lookup = lookup.withColumn(_SALT, F.explode(lookup_salts))
    return salted_facts.join(salted_lookup, [key, _SALT], how).drop(_SALT)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    hot: Sequence | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    size_bound: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a unique-key ``lookup`` on ``key`` (``inner``, ``left`` or ``left_anti``).

    Broadcasts the lookup when its size is within ``max_broadcast_bytes``;
    otherwise salts the hot keys (given, or found by :func:`hot_keys`) and
    shuffles both sides. The size is ``size_bound`` when the caller has a
    proven upper bound (such as the raw input the lookup is derived from)
    within the limit, and is measured with :func:`estimated_bytes` otherwise.
    """
    size = size_bound if size_bound is not None and size_bound <= max_broadcast_bytes else estimated_bytes(lookup)
    if size <= max_broadcast_bytes:
        return facts.join(F.broadcast(lookup), key, how)
    if hot is None:
        hot = hot_keys(facts, key)
    return salted_join(facts, lookup, key, how, hot, salt_buckets)
