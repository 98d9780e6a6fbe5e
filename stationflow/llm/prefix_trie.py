"""The tree of shared beginnings of dialogues, with what caching each beginning would save.

A node is a sequence of turns with which at least one dialogue starts. Equal
dialogues are collapsed first: one weighted sequence stands for all of them,
with a list of the dialogues that end there. A sequence that is the beginning
of another one is no leaf. Every prefix of a sequence then adds the sequence's
weight to its node.

Prefixes are told apart by two 64-bit sums (XOR) of hashes of place, role and
text, so texts are read once and never shuffled. Two different prefixes of one
length would have to agree in 128 bits to be taken for one. Long dialogues are
spread: turns are ordered over range partitions, and each partition's
share of a dialogue is numbered and summed up on its own.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.frames import stored
from stationflow.operators.joins import lookup_join

_ID_RANGE = 4096  # ids that one row of an end list covers at most
_BROADCAST_BYTES = 32 << 20


def with_places(rows: DataFrame, group_col: str, *order: Column | str) -> DataFrame:
    """``rows`` plus ``place``, each row's number within its group, from 1, in the given order.

    Also adds ``part`` and ``at``: the part of its group that a row lies in,
    and its place there. A group of any size is spread over range partitions.
    """
    ordered = stored(
        rows.repartitionByRange(group_col, *order)
        .sortWithinPartitions(group_col, *order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
        "ordered-rows",
    )
    earlier = Window.partitionBy(group_col).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ordered.groupBy(group_col, "part")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .drop("rows")
    )
    return (
        ordered.join(parts, [group_col, "part"])
        .withColumn("at", F.col("at") - F.col("first") + 1)
        .withColumn("place", F.col("before") + F.col("at"))
        .drop("first", "before")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(id, depth, a, b, before_a, before_b, chars, total)`` of every turn: its prefix's key, its parent's key, its own and all characters so far."""
    placed = with_places(turns, "id", F.col("turn").asc_nulls_first(), "x", "y").withColumns(
        {"x": F.xxhash64("place", "x", "y"), "y": F.xxhash64("y", "place", "x")}
    )
    so_far = Window.partitionBy("id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    sums = {"a": F.bit_xor("x"), "b": F.bit_xor("y"), "total": F.sum("chars")}
    parts = placed.groupBy("id", "part").agg(*(s.alias(f"part_{name}") for name, s in sums.items()))
    before = {
        "part_a": F.coalesce(F.bit_xor("part_a").over(earlier), zero),
        "part_b": F.coalesce(F.bit_xor("part_b").over(earlier), zero),
        "part_total": F.coalesce(F.sum("part_total").over(earlier), zero),
    }
    a, b = F.col("a").bitwiseXOR(F.col("part_a")), F.col("b").bitwiseXOR(F.col("part_b"))
    return (
        placed.withColumns({name: s.over(so_far) for name, s in sums.items()})
        .join(parts.withColumns(before), ["id", "part"])
        .select(
            "id",
            F.col("place").alias("depth"),
            a.alias("a"),
            b.alias("b"),
            a.bitwiseXOR(F.col("x")).alias("before_a"),
            b.bitwiseXOR(F.col("y")).alias("before_b"),
            "chars",
            (F.col("total") + F.col("part_total")).alias("total"),
        )
    )


def _node(depth: Column | str, a: str, b: str) -> Column:
    return F.concat_ws(":", F.col(depth) if isinstance(depth, str) else depth, a, b)


def _hashed_lists(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of each node's ids, in ascending order and comma-joined.

    Ids are joined in ranges of bounded length. Each node's ranges then pass
    one after the other through a running hash, so no list is ever held whole.
    """
    ranges = ends.groupBy("node", F.floor(F.col("id") / _ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    in_order = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return in_order.mapInArrow(run, "node string, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per node of the prefix tree of all dialogues, the root (no turns, depth 0) included.

    Columns: the smallest id of the dialogues that start with the node's
    turns, ``depth``, ``parent_<id>`` (the parent's smallest id, null for the
    root), ``n_convs`` (dialogues that start so), ``n_children``, ``n_leaves``
    (childless nodes below it, or itself), ``saved_tokens`` (characters that
    need not be read again if the node and all nodes below it are read once)
    and ``ends_sha256`` (hash of the ids, ascending and comma-joined, of the dialogues that
    end here).

    Turns are ordered by number, those without one first; equal numbers are
    ordered by a hash of role and text. Null roles and texts are empty. Repeated
    rows are turns of their own. Rows without a dialogue id are left out.
    ``conversations`` may list further ids: dialogues without any turn, which
    end at the root. Without any dialogue the result is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    light = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).cast("bigint").alias("id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("second"), text, role).alias("y"),
        F.length(text).cast("bigint").alias("chars"),
    )
    prefixes = stored(_prefixes(light), "dialogue-prefixes")

    # Equal dialogues become one weighted sequence, named by its smallest id.
    last = F.struct("depth", "a", "b", "total")
    whole = prefixes.groupBy("id").agg(F.max(last).alias("last")).select("id", "last.*")
    if conversations is not None:
        named = conversations.select(F.col(conversation_col).cast("bigint").alias("id")).where("id is not null").distinct()
        nothing = [F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b", "total")]
        whole = whole.unionByName(named.join(whole, "id", "left_anti").select("id", *nothing))
    whole = stored(whole.withColumn("node", _node("depth", "a", "b")), "whole-dialogues")
    sequences = stored(
        whole.groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.min("depth").alias("length"), F.min("total").alias("all_chars")),
        "dialogue-sequences",
    )

    root = [F.lit(0).cast("bigint").alias(c) for c in ("depth", "chars", "total")]
    own = sequences.drop("node")
    steps = lookup_join(prefixes, own, "id", max_broadcast_bytes=_BROADCAST_BYTES).select(
        *own.columns, "depth", "chars", "total", _node("depth", "a", "b").alias("node"), _node(F.col("depth") - 1, "before_a", "before_b").alias("parent")
    )
    steps = stored(
        steps.unionByName(own.select("*", *root, F.lit("0:0:0").alias("node"), F.lit(None).cast("string").alias("parent"))), "sequence-prefixes"
    )

    # A sequence that another one goes on from is no leaf.
    inner = steps.where("depth < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("id", F.lit(1).alias("leaf"))
    first = steps.groupBy("node").agg(F.min("id").alias("id"), F.min("chars").alias("chars"))
    # A node's text counts once below every node above it: with the sequence that gives the node its name.
    named_chars = first.groupBy("id").agg(F.sum("chars").alias("named_chars"))
    shares = sequences.select("id").join(named_chars, "id", "left").join(leaves, "id", "left").na.fill(0)
    nodes = stored(
        lookup_join(steps, shares, "id", max_broadcast_bytes=_BROADCAST_BYTES)
        .groupBy("node")
        .agg(
            F.min(F.struct("id", "named_chars", "all_chars")).alias("first"),
            F.min("depth").alias("depth"),
            F.min("parent").alias("parent"),
            F.min(F.col("total") - F.col("chars")).alias("above"),
            F.sum("weight").alias("n_convs"),
            F.sum("leaf").cast("bigint").alias("n_leaves"),
            F.sum(F.col("weight") * F.col("all_chars")).alias("read"),
            F.sum("named_chars").alias("once"),
        ),
        "trie-nodes",
    )
    read = F.col("read") - F.col("n_convs") * F.col("above")
    once = F.col("once") - F.col("first.named_chars") + F.col("first.all_chars") - F.col("above")

    parents = nodes.select(F.col("node").alias("parent"), F.col("first.id").alias("parent_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    return (
        lookup_join(nodes, parents, "parent", "left", max_broadcast_bytes=_BROADCAST_BYTES)
        .join(children, "node", "left")
        .join(_hashed_lists(whole.select("node", "id")), "node", "left")
        .select(
            F.col("first.id").alias(conversation_col),
            "depth",
            F.col("parent_id").alias(f"parent_{conversation_col}"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            "n_leaves",
            (read - once).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
