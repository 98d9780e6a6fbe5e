"""Hard negatives: for an anchor and each of its best matches, other-label vectors that score almost as high.

Scores are exact integer inner products, but few are computed. Every vector is
rotated and described by one-bit codes: the signs of its components, then the
signs of what each code leaves unexplained. Stored beside each code is how well
it is aligned with the vector. Counting bits shared with an anchor gives an
estimated score. By the Cauchy-Schwarz inequality the true one lies within the
anchor's length times that of the unexplained rest, so a vector whose interval
cannot reach the best is ruled out for certain. The others are scored.

Anchors and vectors are dealt into blocks by a hash of their ids, and each pair of
blocks is one task's work, so memory stays bounded and no block is hot.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.frames import stored
from stationflow.llm.vectors import count_and_width, dense, packed, unpacked

LEVELS = 4  # codes per vector
_PLANES = 6  # bits per component of a coded anchor
_EXACT = 2.0**53
_VECTORS = "id bigint, label bigint, whole binary, codes binary, aligned binary, rest binary, anchor boolean"
_SCORES = "anchor_id bigint, partner_id bigint, score bigint"
_NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, partner_id bigint, score bigint"


@cache
def _rotation(width: int) -> np.ndarray:
    """Orthogonal map to the next multiple of 64 dimensions."""
    size = max(64, -(-width // 64) * 64)
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0][:width]


def encode(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes ``(n, LEVELS, words)``, their alignments ``(n, LEVELS)`` and the lengths left unexplained after each."""
    rest = whole @ _rotation(whole.shape[1])
    size = rest.shape[1]
    codes, aligned, left = [], [], []
    for _ in range(LEVELS):
        signs = rest >= 0
        codes.append(np.packbits(signs, axis=1, bitorder="little").view("<u8"))
        aligned.append((np.abs(rest).sum(axis=1) / np.sqrt(size)).astype("<f4"))
        rest = rest - np.where(signs, 1, -1) * (aligned[-1].astype(float) / np.sqrt(size))[:, None]
        left.append((np.linalg.norm(rest, axis=1) * (1 + 1e-6)).astype("<f4"))
    return np.stack(codes, 1), np.stack(aligned, 1), np.stack(left, 1)


class Anchor:
    """An anchor in a few bits per component, to be compared with codes by counting bits."""

    def __init__(self, whole: np.ndarray):
        turned = whole @ _rotation(len(whole))
        self.whole, self.length, self.size = whole, np.linalg.norm(whole), len(turned)
        self.low = turned.min()
        self.step = (turned.max() - self.low) / (2**_PLANES - 1) or 1.0
        levels = np.rint((turned - self.low) / self.step).astype(np.uint8)
        self.planes = [np.packbits(levels >> i & 1, bitorder="little").view("<u8") for i in range(_PLANES)]
        coded = self.low + self.step * levels
        self.total, self.error = coded.sum(), np.linalg.norm(turned - coded)

    def along(self, codes: np.ndarray) -> np.ndarray:
        """Inner products of the coded anchor with code vectors of length one."""
        ones = self.low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        for i, plane in enumerate(self.planes):
            ones = ones + self.step * 2**i * np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64)
        return (2 * ones - self.total) / np.sqrt(self.size)


class Block:
    """Vectors of one block, each id once."""

    def __init__(self, table: pa.Table, width: int):
        order = table.append_column("place", pa.array(range(len(table)))).select(["id", "label", "whole", "place"])
        places = order.sort_by([("id", "ascending"), ("label", "ascending"), ("whole", "ascending")])["place"].to_numpy()
        ids = table["id"].to_numpy()[places]
        table = table.take(places[np.append(True, ids[1:] != ids[:-1])] if len(ids) else places)
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.whole = unpacked(table["whole"], "<i4", width).astype(float)
        self.table = table

    def decode(self) -> Block:
        words = _rotation(self.whole.shape[1]).shape[1] // 64
        self.codes = unpacked(self.table["codes"], "<u8", LEVELS * words).reshape(-1, LEVELS, words)
        self.aligned, self.rest = (unpacked(self.table[c], "<f4", LEVELS).astype(float) for c in ("aligned", "rest"))
        self.length = np.linalg.norm(self.whole, axis=1)
        return self

    def scores(self, anchor: Anchor, rows: np.ndarray, can_matter: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that no code rules out, with their exact scores, best first, then by smaller id."""
        estimate = np.zeros(len(rows))
        for level in range(LEVELS):
            estimate = estimate + self.aligned[rows, level] * anchor.along(self.codes[rows, level])
            left = self.rest[rows, level]
            apart = left * anchor.length + (self.length[rows] + left) * anchor.error
            apart = apart + 1e-9 * (1 + anchor.length * self.length[rows])
            keep = can_matter(estimate - apart, estimate + apart)
            rows, estimate = rows[keep], estimate[keep]
        scores = (self.whole[rows] @ anchor.whole).astype(np.int64)
        order = np.lexsort((self.ids[rows], -scores))
        return rows[order], scores[order]


def _best(k: int) -> Callable:
    """Whether an interval can be among the ``k`` highest."""
    return lambda low, high: high >= (np.partition(low, -k)[-k] if len(low) > k else -np.inf)


def _best_between(k: int, bands: list[tuple[float, float]]) -> Callable:
    """Whether an interval can be among the ``k`` highest of any band."""

    def can_matter(low, high):
        keep = np.zeros(len(low), bool)
        for least, most in bands:
            sure = low[(low >= least) & (high <= most)]
            keep |= (low <= most) & (high >= (np.partition(sure, -k)[-k] if len(sure) >= k else least))
        return keep

    return can_matter


def _table(columns: list[list], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.table([pa.array(np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64)) for c in columns], names)


def _prepared(vectors: DataFrame, is_anchor: Column, scale: int, width: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Usable rows as ``_VECTORS``: whole numbers, codes and alignments."""

    def run(batches):
        for batch in batches:
            values, usable = dense(batch.column(2), width)
            whole = np.floor(scale * values[usable])
            if (np.square(whole).sum(axis=1) >= _EXACT).any():
                raise ValueError("a vector is too long for exact integer scores; use a smaller scale")
            ids, labels, _, anchors = (column.filter(pa.array(usable)) for column in batch.columns)
            yield pa.RecordBatch.from_arrays(
                [ids, labels, packed(whole.astype("<i4")), *map(packed, encode(whole)), anchors],
                ["id", "label", "whole", "codes", "aligned", "rest", "anchor"],
            )

    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), vector_col, F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    )
    return rows.where("id is not null and label is not null").mapInArrow(run, _VECTORS)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    block_rows: int = 16384,
    block_anchors: int = 1024,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors. An anchor's positives are the
    ``positives`` best-scoring other rows of its label. For each of them come
    the best ``negatives`` rows of another label that score between
    ``least_percent`` and ``most_percent`` of it. Equal scores go by smaller
    id. The result is exact and covers all rows.

    Rows take no part if their id, label or vector is null, or if a component is
    null or not finite. Shorter vectors count as if they ended in zeros. Of
    rows that repeat an id, the one with the smallest label and vector counts. A vector whose
    squared length in whole numbers reaches 2**53 stops the job.
    """
    count, width = count_and_width(vectors, vector_col)
    prepared = stored(_prepared(vectors, is_anchor, scale, width, id_col, label_col, vector_col), "coded-vectors")
    blocks = max(1, -(-count // block_rows))
    groups = max(1, -(-prepared.where("anchor").count() // block_anchors))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = prepared.drop("anchor").withColumns({"block": dealt(blocks), "anchors": numbers(groups)}).groupBy("block", "anchors")
    anchors = prepared.where("anchor").select("id", "label", "whole")

    def meet(side: DataFrame, function: Callable, schema: str) -> DataFrame:
        """``function`` over every block of anchors and every block of rows."""
        copies = side.withColumns({"anchors": dealt(groups), "block": numbers(blocks)})
        return copies.groupBy("block", "anchors").cogroup(rows).applyInArrow(function, schema)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [], [], []
        asked, block = Block(left, width), Block(right, width).decode()
        by_label = {label: np.flatnonzero(block.labels == label) for label in np.unique(asked.labels)}
        for anchor_id, label, whole in zip(asked.ids, asked.labels, asked.whole):
            others = by_label[label][block.ids[by_label[label]] != anchor_id]
            found, scores = block.scores(Anchor(whole), others, _best(positives))
            for column, values in zip(out, (np.full(len(found), anchor_id), block.ids[found], scores)):
                column.append(values[:positives])
        return _table(out, _SCORES)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [], [], [], [], []
        asked, block = Block(left, width), Block(right, width).decode()
        by_label = {label: np.flatnonzero(block.labels != label) for label in np.unique(asked.labels)}
        for anchor_id, label, whole, found in zip(asked.ids, asked.labels, asked.whole, asked.table["positives"].to_pylist()):
            bands = [(least_percent * p["score"] / 100, most_percent * p["score"] / 100) for p in found]
            others = by_label[label]
            rows_left, scores = block.scores(Anchor(whole), others[block.ids[others] != anchor_id], _best_between(negatives, bands))
            for p in found:
                inside = (100 * scores >= least_percent * p["score"]) & (100 * scores <= most_percent * p["score"])
                best = np.flatnonzero(inside)[:negatives]
                same = lambda value: np.full(len(best), value)
                for column, values in zip(out, (same(anchor_id), same(p["id"]), same(p["score"]), block.ids[rows_left[best]], scores[best])):
                    column.append(values)
        return _table(out, _NEGATIVES)

    def ranked(found: DataFrame, most: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "partner_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = ranked(meet(anchors, find_positives, _SCORES), positives, "anchor_id")
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("partner_id").alias("id"), "score")).alias("positives"))
    asked = stored(anchors.join(lists, "id"), "anchors-with-positives")
    return ranked(meet(asked, find_negatives, _NEGATIVES), negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
