"""Plain versions of corpus operators, which compare everything with everything."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np


def trie(dialogues: dict[int, tuple]) -> set[tuple]:
    """Rows of the prefix tree of ``dialogues``, which maps ids to tuples of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in dialogues.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        gain = (len(ids) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += gain
            leaves[node[:d]] += not children[node]
    return {
        (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def hard_negatives(vectors: list[tuple], is_anchor) -> set[tuple]:
    """Result rows for ``vectors`` of (id, label, whole numbers)."""
    out = set()
    for anchor_id, label, anchor in vectors:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-sum(map(int.__mul__, anchor, v)), i, own) for i, own, v in vectors if i != anchor_id)
        for best, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best][:3]
            out |= {(anchor_id, positive_id, n, i, -best, -score) for n, (score, i, _) in enumerate(near, 1)}
    return out


def similar_vectors(vectors: dict[int, list | None], min_cosine: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id, by id."""
    usable = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i in vectors}
    for i, a in usable.items():
        links[i] = {j for j, b in usable.items() if j != i and a @ b / np.sqrt((a @ a) * (b @ b)) >= min_cosine}
    least = {i: i for i in vectors}
    while (turned := {i: min([least[i], *(least[j] for j in links[i])]) for i in least}) != least:
        least = turned
    return {i: (len(links[i]), least[i]) for i in vectors}
