"""Group near-duplicate vectors: k-means cells, cosine products within them, one vector kept per group.

Equal vectors are one class from the start. Spherical k-means, fitted on a
bounded sample, gives every vector its nearest cell. It also joins the cells
that are almost as near, so that a similar vector on the other side of a
border is still met. Within a cell, blocks of vectors are compared by matrix
products, each pair of blocks in a task of its own.

The heart of a cell needs no products: vectors within half the linking angle of
the cell's centre are all linked with each other. So a huge group of near copies
costs time in proportion to its size, not to its square.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.components import connected_components
from stationflow.llm.frames import stored
from stationflow.llm.vectors import count_and_width, dense, packed, unpacked
from stationflow.operators.joins import lookup_join

_BROADCAST_BYTES = 32 << 20
_ROUNDS = 6
# A vector joins the cells within so many standard deviations of the difference that a similar vector's cosine with a centre has.
# Of random pairs just similar enough, this finds 99 in 100, and nearly all pairs that are more similar.
_DEVIATIONS = 1.25


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; zero vectors stay zero."""
    vectors = vectors.astype(float)
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny)


def fit_centres(sample: np.ndarray, cells: int, min_cosine: float) -> np.ndarray:
    """Spherical k-means: at most ``cells`` centres, none so near another one that their members would be linked."""
    centres = sample[:cells]

    def settle(centres: np.ndarray) -> np.ndarray:
        for _ in range(_ROUNDS):
            nearest = (sample @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, sample)
            centres = np.where(np.abs(sums).max(axis=1, keepdims=True, initial=0) > 1e-9, directions(sums), centres)
        return centres

    if not len(centres):
        return centres
    centres = settle(centres)
    near = np.triu(centres @ centres.T >= min_cosine, 1)
    apart = np.ones(len(centres), bool)
    for i in range(len(centres)):
        if apart[i]:
            apart &= ~near[i]
    return settle(centres[apart])


def _smallest_reachable(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of ``linked`` reaches through links."""
    most = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(linked, b, most).min(axis=1, initial=most))
        new_b = np.minimum(b, np.where(linked.T, new_a, most).min(axis=1, initial=most))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


class _Side:
    """Vectors of one block of a cell."""

    def __init__(self, table: pa.Table, dtype: str, width: int, cell: int):
        self.ids, self.weight, self.heart = (table[c].to_numpy() for c in ("id", "weight", "heart"))
        self.units = directions(unpacked(table["vector"], dtype, width))
        self.earlier = [{c for c in cells if c < cell} for cells in table["cells"].to_pylist()]

    def take(self, rows: np.ndarray) -> _Side:
        side = object.__new__(_Side)
        side.ids, side.weight, side.heart, side.units = self.ids[rows], self.weight[rows], self.heart[rows], self.units[rows]
        side.earlier = [self.earlier[i] for i in np.flatnonzero(rows)]
        return side

    def members(self, cells: dict[int, int]) -> np.ndarray:
        out = np.zeros((len(self.ids), len(cells)), np.float32)
        for row, own in zip(out, self.earlier):
            row[[cells[c] for c in own]] = 1
        return out


def _links(a: _Side, b: _Side, min_cosine: float) -> tuple[_Side, _Side, np.ndarray]:
    """The vectors with links between two blocks, and their links. Pairs that an earlier cell or a heart counts are left out."""
    linked = a.units @ b.units.T >= min_cosine
    linked &= a.ids[:, None] != b.ids
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    a, b, linked = a.take(rows), b.take(columns), linked[np.ix_(rows, columns)]
    cells = {c: n for n, c in enumerate(sorted(set().union(*a.earlier, *b.earlier)))}
    if cells:
        linked &= a.members(cells) @ b.members(cells).T == 0
    linked &= (a.heart[:, None] != b.heart) | (a.heart[:, None] < 0)
    return a, b, linked


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    cell_vectors: int = 250,
    max_cells: int = 4096,
    sample_per_cell: int = 32,
    block_vectors: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The id, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors are linked if their cosine, in double precision, is at least
    ``min_cosine``. ``n_links`` counts a vector's links, ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks that vector. No pair below
    ``min_cosine`` is ever linked. A pair above it is missed only if no cell holds both,
    which is rare (see the test of recall); equal vectors are never missed.

    There is one cell per ``cell_vectors`` different vectors, ``max_cells`` at most, fitted on
    ``sample_per_cell`` vectors for each. Null and zero vectors and those with null or
    non-finite components are linked with nothing; so are rows without an id.
    Shorter vectors count as if they ended in zeros. Each row of a repeated id
    counts as a vector, and gets the result of its own vector.
    """
    _, width = count_and_width(vectors, vector_col)
    dtype = "<f4" if vectors.schema[vector_col].dataType.elementType == T.FloatType() else "<f8"

    def keyed(batches):
        for batch in batches:
            values, usable = dense(batch.column(1), width)
            usable &= values.any(axis=1) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            values = [(row + 0.0).astype(dtype).tobytes() if ok else None for row, ok in zip(values, usable)]
            keys = [v and hashlib.blake2b(v, digest_size=16).hexdigest() for v in values]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.string()), pa.array(values, pa.binary())], ["id", "key", "vector"])

    rows = stored(vectors.select(F.col(id_col).cast("bigint").alias("id"), vector_col).mapInArrow(keyed, "id bigint, key string, vector binary"), "vector-keys")
    classes = stored(
        rows.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.any_value("vector").alias("vector")),
        "different-vectors",
    )
    cells = min(max_cells, -(-classes.count() // cell_vectors))
    sample = classes.orderBy("key").select("vector").limit(cells * sample_per_cell).toArrow()["vector"]
    centres = fit_centres(directions(unpacked(sample, dtype, width)), cells, min_cosine)
    margin = _DEVIATIONS * np.sqrt(2 * (1 - min_cosine**2) / max(width, 1))
    heart_cosine = np.sqrt((1 + min_cosine) / 2) + 1e-9

    def celled(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            near = directions(unpacked(table["vector"], dtype, width)) @ centres.T
            home, best = near.argmax(axis=1), near.max(axis=1)
            joined = [np.flatnonzero(row).astype(np.int32) for row in near >= best[:, None] - margin]
            heart = np.where(best >= heart_cosine, home, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined, pa.list_(pa.int32())), pa.array(heart)], ["id", "weight", "vector", "cells", "heart"])

    # One heart per cell: its vectors are linked with each other, without a product.
    in_cells = "id bigint, weight bigint, vector binary, cells array<int>, heart int"
    placed = stored(classes.select("id", "weight", "vector").mapInArrow(celled, in_cells), "vectors-in-cells")
    hearts = placed.where("heart >= 0").groupBy("heart").agg(F.sum("weight").alias("all"), F.min("id").alias("root"))
    by_heart = placed.select("id", "weight", "heart").join(F.broadcast(hearts), "heart").select("id", (F.col("all") - F.col("weight")).alias("links"), "root")

    # Blocks of a cell: first those outside the heart, which meet all blocks, then those of the heart, which meet only the former.
    members = placed.withColumn("cell", F.explode("cells")).withColumn("inner", F.col("cell") == F.col("heart"))
    sizes = members.groupBy("cell").agg(*(F.ceil(F.count_if(c) / block_vectors).cast("int").alias(n) for n, c in (("outer_blocks", ~F.col("inner")), ("inner_blocks", F.col("inner")))))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int")
    block = F.when(F.col("inner"), F.col("outer_blocks") + dealt(F.col("inner_blocks"))).otherwise(dealt(F.col("outer_blocks")))
    partners = F.when(F.col("inner"), F.col("outer_blocks")).otherwise(F.col("outer_blocks") + F.col("inner_blocks"))
    meetings = (
        members.join(F.broadcast(sizes), "cell")
        .withColumns({"block": block, "partners": partners})
        .where("partners > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "weight", "vector", "cells", "heart")
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, low, high = (k.as_py() for k in key)
        blocks = table["block"].to_numpy()
        a, b = (_Side(table.filter(pa.array(blocks == n)), dtype, width, cell) for n in (low, high))
        a, b, linked = _links(a, b, min_cosine)
        root_a, root_b = _smallest_reachable(linked, a.ids, b.ids)
        found = [(a.ids, linked @ b.weight, root_a)]
        if low != high:
            found.append((b.ids, linked.T @ a.weight, root_b))
        ids, links, roots = map(np.concatenate, zip(*found))
        some = links > 0
        return pa.table([pa.array(c[some].astype(np.int64)) for c in (ids, links, roots)], ["id", "links", "root"])

    found = stored(
        meetings.groupBy("cell", "low", "high").applyInArrow(compare, "id bigint, links bigint, root bigint").unionByName(by_heart), "vector-links"
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (
        classes.select("key", "id", "weight")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return lookup_join(rows.select("id", "key"), named, "key", "left", max_broadcast_bytes=_BROADCAST_BYTES).select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_one_per_group(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", **options) -> DataFrame:
    """``vectors``, columns unchanged, with only the smallest id of each group; rows without an id stay."""
    copies = group_similar_vectors(vectors, id_col=id_col, vector_col=vector_col, **options).where("not kept").select(id_col).distinct()
    return vectors.join(copies, id_col, "left_anti").select(*vectors.columns)
