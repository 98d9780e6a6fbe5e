"""Group near-duplicate documents: banded MinHash finds candidates, odd sketches sift them, full sets confirm.

A document is its set of word shingles. Equal sets are one class from the
start, so thousands of copies cost no more than one. Each class gets MinHash
samples; classes that agree on all samples of a band are candidates. The
samples are also folded into an odd sketch, a bitmap of parities: the number
of differing bits between two sketches estimates how many samples differ, and
so the similarity, most precisely where it is high. Pairs that pass are
confirmed on their full shingle sets. A second parity bitmap, of the shingles
themselves, rules pairs out for certain: it never differs in more bits than
the sets differ in shingles.

Pairs are not formed within whole groups. First every class is compared with
the most central class of its bands only, which joins most groups. Then only
classes that are still in different groups are compared with each other.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.frames import map_batches, stored

BANDS, ROWS = 30, 5  # similarity 0.8 shares no band once in 150,000 pairs
_SKETCH_BITS = 512
_PARITY_BITS = 1024
# Sketches this similar are confirmed: 0.8 less five standard errors of the estimate.
_SLACK = 0.19
_CACHED_WORDS = 200_000


class _WordHashes(dict):
    """Hashes by word, forgotten when too many words have been seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, size: int, hashes: dict) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; a shorter text is one shingle."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    words = np.fromiter((hashes[w] for w in found), np.uint64, len(found))
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20240607)
    n = BANDS * ROWS
    return rng.integers(0, 1 << 32, n, np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, n, np.uint32)


def minhashes(shingle_hashes: np.ndarray) -> np.ndarray:
    """One sample per permutation: the least permuted hash of the set."""
    factor, shift = _permutations()
    least = np.full(len(factor), np.iinfo(np.uint32).max, np.uint32)
    short = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, ((short[i : i + 2048, None] ^ shift) * factor).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    rows = samples.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    for i in range(ROWS):
        keys = (keys ^ rows[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit words: each sample flips one bit."""
    mixed = (samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    flips = np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def set_parity(shingle_hashes: np.ndarray) -> np.ndarray:
    """Parity bitmap of the shingles themselves, as 64-bit words."""
    flips = np.bincount((shingle_hashes >> np.uint64(54)).astype(np.int64), minlength=_PARITY_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits expected at ``similarity``: each of the differing samples flips a bit on either side."""
    flips = 2 * BANDS * ROWS * (1 - similarity)
    return round(_SKETCH_BITS / 2 * (1 - (1 - 2 / _SKETCH_BITS) ** flips))


def _sign(ids, texts, size):
    hashes = _WordHashes()
    out = [], [], [], [], []
    for doc_id, text in zip(ids, texts):
        found = shingles(text or "", size, hashes)
        samples = minhashes(found) if len(found) else None
        row = (
            doc_id,
            len(found),
            hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None,
            band_keys(samples) if len(found) else [],
            np.concatenate([odd_sketch(samples), set_parity(found)]) if len(found) else [],
        )
        for column, value in zip(out, row):
            column.append(value)
    return out


def _full_sets(ids, texts, size):
    hashes = _WordHashes()
    return ids, [shingles(text or "", size, hashes).view(np.int64) for text in texts]


def _differing_bits(a: str, b: str, first: int, bits: int) -> Column:
    words = range(first, first + bits // 64)
    return sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in words), F.lit(0))


def _similar_sketches(a: str, b: str, similarity: float) -> Column:
    """Whether sizes, set parities and odd sketches leave it possible that two classes are similar enough."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    most_apart = (small + large) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (
        (small >= large * similarity)
        & (_differing_bits(a, b, _SKETCH_BITS // 64, _PARITY_BITS) <= most_apart)
        & (_differing_bits(a, b, 0, _SKETCH_BITS) <= most_differing_bits(similarity - _SLACK))
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if they share at least ``min_percent`` percent of
    their combined distinct shingles. ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks that document. Words are separated by
    ASCII white space, and A-Z count as lower case.

    A document without words has no shingles and is linked with nothing. One
    row comes back per input row; rows that repeat an id get the same
    component. A document without an id is never linked and always kept.
    Other columns are ignored, whatever their names.
    """
    similarity = min_percent / 100
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(
        map_batches(
            rows,
            lambda ids, texts: _sign(ids, texts, shingle_words),
            {"id": "bigint", "n": "bigint", "set_id": "binary", "keys": "array<bigint>", "sketch": "array<bigint>"},
        ),
        "shingle-signatures",
    )

    # One class per different set, named by its smallest id; equal sets have equal signatures.
    of_class = stored(
        signed.where("n > 0 and id is not null")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in ("n", "keys", "sketch"))),
        "shingle-classes",
    )
    keyed = of_class.select(F.explode("keys").alias("key"), "id")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(keyed.join(shared, "key"), "shared-bands")
    candidates = members.select("id").distinct()
    sketches = stored(of_class.select("id", "n", "sketch").join(candidates, "id"), "candidate-sketches")
    sets = stored(
        map_batches(
            rows.join(candidates, "id", "left_semi"),
            lambda ids, texts: _full_sets(ids, texts, shingle_words),
            {"id": "bigint", "shingles": "array<bigint>"},
        ),
        "candidate-shingles",
    ).dropDuplicates(["id"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``(a, b)`` whose full sets are similar enough."""
        common = F.size(F.array_intersect("x", "y"))
        return (
            pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * common >= min_percent * (F.size("x") + F.size("y") - common))
            .select("a", "b")
        )

    # First every class meets the most central class of its bands, and keeps the most central that looks similar.
    centrality = members.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = members.join(centrality, "id").groupBy("key").agg(F.max(F.struct("weight", F.negative("id").alias("id"))).alias("centre"))
    met = members.join(centres, "key").select("id", (-F.col("centre.id")).alias("b"), "centre.weight").where("id != b").distinct()
    first_links = stored(
        confirmed(
            met.join(sketches.alias("a"), "id")
            .join(sketches.withColumnRenamed("id", "b").alias("b"), "b")
            .where(_similar_sketches("a", "b", similarity))
            .groupBy("id")
            .agg(F.max(F.struct("weight", F.negative("b").alias("b"))).alias("centre"))
            .select(F.col("id").alias("a"), (-F.col("centre.b")).alias("b"))
        ),
        "first-links",
    )
    groups = connected_components(first_links)

    # Then classes meet those of their bands that are not in their group yet.
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = grouped.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("main < other").select("key", "main")
    apart = stored(grouped.join(open_keys, "key").join(sketches, "id"), "open-bands")
    open_pairs = (
        apart.where("component > main")
        .alias("a")
        .join(
            apart.alias("b"),
            (F.col("a.key") == F.col("b.key")) & (F.col("a.component") > F.col("b.component")) & _similar_sketches("a", "b", similarity),
        )
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )
    more_links = confirmed(stored(open_pairs, "open-pairs"))
    components = connected_components(first_links.unionByName(more_links))

    named = of_class.select("set_id", F.col("id").alias("node")).join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(named, "set_id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``documents``, columns unchanged, with only the smallest id of each near-duplicate group.

    Documents without an id stay, and rows that repeat a kept id stay together.
    """
    copies = group_near_duplicates(documents, id_col=id_col, text_col=text_col, **options).where("not kept").select(id_col)
    return documents.join(copies, id_col, "left_anti").select(*documents.columns)
