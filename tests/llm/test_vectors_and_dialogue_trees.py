"""Hard negatives, vector groups and dialogue trees against plain versions, on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import hard_negatives, prefix_trie, vector_groups
from tests.llm import plain

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, weight string, cell string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "i", "w", "c") for row in rows], VECTORS)


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, copies, near copies around two centres, and unusable ones."""
    rng = np.random.default_rng(3)
    near = lambda centre, n, spread: centre + spread * rng.standard_normal((n, 16)) / 4
    found = np.concatenate([rng.standard_normal((150, 16)), near(rng.standard_normal(16), 60, 0.3), near(rng.standard_normal(16), 60, 1.2)])
    rows = [(i, v, i % 3) for i, v in enumerate(found.astype("f4").tolist())]
    rows += [(300 + i, rows[i][1], 1) for i in range(20)] + [(330 + i, rows[160][1], 2) for i in range(40)]
    return rows + [(400, None, 1), (401, [0.0] * 16, 1), (402, [math.nan] + [1.0] * 15, 2), (403, [None] + [1.0] * 15, 0), (404, [], 0), (405, rows[3][1], None), (406, [1.0] * 4, 0)]


def test_hard_negatives_equal_the_plain_version(spark, vectors):
    usable = [
        (i, label, [math.floor(256 * x) for x in v] + [0] * (16 - len(v)))
        for i, v, label in vectors
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    expected = plain.hard_negatives(usable, lambda i: i % 7 == 0)
    for blocks in ({}, {"block_rows": 50, "block_anchors": 9}):
        got = hard_negatives.mine_hard_negatives(table(spark, vectors), F.col("vec_id") % 7 == 0, **blocks).collect()
        assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected


def test_no_score_lies_outside_its_interval():
    rng = np.random.default_rng(5)
    whole = np.floor(256 * np.concatenate([rng.standard_normal((200, 70)), rng.exponential(2, (50, 70)), np.zeros((1, 70))]))
    codes, aligned, rest = hard_negatives.encode(whole)
    length = np.linalg.norm(whole, axis=1)
    for query in whole[::10]:
        anchor = hard_negatives.Anchor(query)
        estimate = sum(aligned[:, level] * anchor.along(codes[:, level]) for level in range(hard_negatives.LEVELS))
        most = rest[:, -1] * anchor.length + (length + rest[:, -1]) * anchor.error + 1e-9 * (1 + anchor.length * length)
        assert (np.abs(estimate - whole @ query) <= most).all()


@pytest.mark.parametrize("cell_vectors, block_vectors", [(1000, 2048), (20, 15)])
def test_vector_groups_equal_the_plain_version(spark, vectors, cell_vectors, block_vectors):
    expected = plain.similar_vectors({i: v and v + [0.0] * (16 - len(v)) for i, v, _ in vectors}, 0.9)
    got = vector_groups.group_similar_vectors(table(spark, vectors), cell_vectors=cell_vectors, block_vectors=block_vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected and len(got) == len(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_vectors_just_similar_enough_are_found(spark):
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(rng.standard_normal((3000, 64)))
    apart = rng.standard_normal(first.shape)
    apart = unit(apart - (apart * first).sum(axis=1, keepdims=True) * first)
    both = np.concatenate([first, 0.905 * first + math.sqrt(1 - 0.905**2) * apart])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(both.tolist())], "vec_id bigint, embedding array<double>")
    found = vector_groups.group_similar_vectors(rows, cell_vectors=100).agg(F.sum("n_links")).first()[0]
    assert found / len(both) >= 0.98


def test_one_vector_of_each_group_stays(spark, vectors):
    rows = table(spark, vectors)
    kept = vector_groups.keep_one_per_group(rows)
    assert kept.columns == rows.columns
    least = {i for i, (_, component) in plain.similar_vectors({i: v and v + [0.0] * (16 - len(v)) for i, v, _ in vectors}, 0.9).items() if i == component}
    assert {r.vec_id for r in kept.collect()} == least


def dialogues(spark, rows):
    return spark.createDataFrame([(*row, "i", 1) for row in rows], "conv_id bigint, turn bigint, role string, text string, id string, depth int")


def test_dialogue_tree_equals_the_plain_version(spark):
    rng = np.random.default_rng(9)
    rows = [(c, t, "user" if t % 2 else None, ["hi", "hé", "", None][rng.integers(4)]) for c in range(120) for t in range(rng.integers(1, 7))]
    long = [(500, t, "user", f"turn {t}") for t in range(3000)] + [(501, t, "user", f"turn {t}") for t in range(2500)]
    rows += long + [(7, None, "system", "first of all"), (7, None, "system", "first of all"), (None, 1, "user", "nowhere")]
    turns = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if c is not None:
            turns[c] = (*turns.get(c, ()), (role or "", text or ""))
    silent = spark.createDataFrame([(600,), (601,), (601,), (7,), (None,)], "conv_id bigint")
    # The plain version takes too long for thousands of turns, so long dialogues are checked by their own nodes below.
    short = {c: t for c, t in turns.items() if c < 500} | {600: (), 601: ()}
    got = [tuple(r) for r in prefix_trie.conversation_trie(dialogues(spark, [r for r in rows if (r[0] or 0) < 500]), silent).collect()]
    assert len(got) == len(set(got)) and set(got) == plain.trie(short)

    deep = prefix_trie.conversation_trie(dialogues(spark, long)).orderBy("depth").collect()
    assert [r.depth for r in deep] == list(range(3001))
    assert [r.n_convs for r in deep] == [2] * 2501 + [1] * 500
    assert {r.n_leaves for r in deep} == {1} and deep[2500].n_children == 1
    assert deep[0].saved_tokens == sum(len(f"turn {t}") for t in range(2500)) and deep[2500].saved_tokens == len("turn 2499")


def test_empty_tables_give_empty_results(spark):
    assert prefix_trie.conversation_trie(dialogues(spark, [])).count() == 0
    assert hard_negatives.mine_hard_negatives(table(spark, []), F.col("vec_id") % 7 == 0).count() == 0
    assert vector_groups.group_similar_vectors(table(spark, [])).count() == 0
    nothing = vector_groups.group_similar_vectors(table(spark, [(1, None, 1), (None, [1.0], 1), (None, [1.0], 1)])).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in nothing) == [(0, 0, True), (0, 0, True), (1, 0, True)]
