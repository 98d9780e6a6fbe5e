"""Quality rules on text statistics, with an isolation forest for what fixed rules miss.

One pass counts a text's words, characters in words, symbols, repeated lines
and repeated three-word windows, and derives rates. Texts that are
too short or repeat themselves fail the fixed rules. Isolation forests judge
the rest, one over all rates together and one per rate: their trees split
good documents at random values, and a document that ends on short
paths is an anomaly. Every good labelled document grows at least one tree, and all labelled
documents set the score from which each forest rejects, so that a rate which
says nothing about quality rejects nothing.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import map_batches, stored
from stationflow.llm.learning import training_labels

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_PUNCTUATION = b"!?.,;:-_=+/\\~^\"'"
RATES = ("word length", "symbols", "capitals", "punctuation", "repeated words", "repeated lines")
# Scores from 0 to 1 are counted in so many steps, so that the counts stay small however many documents there are.
STEPS = 10_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, its first place included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64)
    if len(numbers) == len(words):
        return 0
    size = np.uint64(len(numbers))
    if len(numbers) < 2_000_000:
        windows = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    else:
        _, pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)
        windows = pairs[:-1].astype(np.uint64) * size + ids[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    found = count[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(found) + shift] |= found
    return int(covered.sum())


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS``, and the rates the forest looks at."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n_words = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(text) - (len(data) - sum(map(len, words)))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    repeats = repeated_words(words)
    counts = [n_words, word_chars, n_symbols, len(lines) - len(set(lines)), repeats]
    chars = max(1, word_chars)
    rates = [
        word_chars / max(1, n_words),
        n_symbols / chars,
        (len(data) - len(data.translate(None, _UPPER))) / chars,
        (len(data) - len(data.translate(None, _PUNCTUATION))) / chars,
        repeats / max(1, n_words),
        counts[3] / max(1, len(lines)),
    ]
    return counts, rates


def count_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, the counts of every text as ``bigint`` and its ``rates``; a null text counts as empty."""

    def count(ids, texts):
        rows = [text_statistics(t or "") for t in texts]
        return ids, *([counts[i] for counts, _ in rows] for i in range(len(COUNTS))), [rates for _, rates in rows]

    rows = documents.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return map_batches(rows, count, {id_col: "bigint", **dict.fromkeys(COUNTS, "bigint"), "rates": "array<double>"})


def _mean_path(n: int) -> float:
    """Mean length of an unsuccessful search in a binary tree of ``n`` values."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass(frozen=True)
class IsolationForest:
    """Anomaly score of one statistic: ``scores[i]`` from ``starts[i]`` up to the next start, and ``scores[0]`` below."""

    starts: np.ndarray
    scores: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1: about 0.5 is ordinary, and values on short paths come near 1."""
        return self.scores[np.maximum(np.searchsorted(self.starts, values, side="right") - 1, 0)]


def _reach(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds for splits: the range of each statistic and half as much on either side, so that values beyond it end early."""
    low, high = rows.min(axis=0), rows.max(axis=0)
    beyond = np.maximum((high - low) / 2, 1e-6 * np.maximum(1.0, np.abs(high)))
    return low - beyond, high + beyond


def _isolate(values: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """One tree over sorted values, as a step function: starts, and the path length from each start."""
    starts, paths = [], []
    low, high = _reach(values)
    todo = [(-np.inf, low, high, 0, values)]
    while todo:
        start, low, high, level, rows = todo.pop()
        if level == depth or len(rows) < 2:
            starts.append(start)
            paths.append(level + _mean_path(len(rows)))
            continue
        split = rng.uniform(low, high)
        at = np.searchsorted(rows, split)
        todo += [(split, split, high, level + 1, rows[at:]), (start, low, split, level + 1, rows[:at])]
    return np.array(starts), np.array(paths)


def grow_forest(values: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 5) -> IsolationForest:
    """Isolate random samples of ``values`` by random splits, to the depth of a balanced tree."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(values))
    depth = math.ceil(math.log2(max(2, sample)))
    steps = [_isolate(np.sort(rng.choice(values, sample, replace=False)), depth, rng) for _ in range(trees)]
    return _step_forest([(starts, paths / max(_mean_path(sample), 1e-9)) for starts, paths in steps])


def _step_forest(steps: list[tuple[np.ndarray, np.ndarray]]) -> IsolationForest:
    """The forest of trees given as step functions, with path lengths in proportion to the mean path."""
    starts = np.unique(np.concatenate([s for s, _ in steps]))
    mean = sum(paths[np.searchsorted(s, starts, side="right") - 1] for s, paths in steps) / len(steps)
    return IsolationForest(starts, 2.0**-mean)


@dataclass(frozen=True)
class JointForest:
    """Trees that split rows at a random statistic each time, as heaps of ``(statistic, split, path length)``."""

    columns: np.ndarray
    splits: np.ndarray
    paths: np.ndarray
    normal: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, as of :class:`IsolationForest`."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for columns, splits, paths in zip(self.columns, self.splits, self.paths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(math.log2(len(paths) + 1)) - 1):
                node = 2 * node + 1 + (rows[every, columns[node]] >= splits[node])
            total += paths[node]
        return 2.0 ** (-total / len(self.paths) / self.normal)


def _isolate_jointly(rows: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree over all statistics, as heaps of columns, splits and path lengths."""
    size = 2 ** (depth + 1) - 1
    columns, splits, paths = np.zeros(size, np.int64), np.full(size, np.inf), np.zeros(size)
    todo = [(0, 0, rows, *_reach(rows))]
    while todo:
        node, level, part, low, high = todo.pop()
        if level == depth or len(part) < 2:
            path = level + _mean_path(len(part))
            for _ in range(level, depth):  # an early leaf goes on to the left, down to the last level
                node = 2 * node + 1
            paths[node] = path
            continue
        column = rng.integers(rows.shape[1])
        split = rng.uniform(low[column], high[column])
        columns[node], splits[node] = column, split
        above, inner = part[:, column] >= split, np.arange(len(low)) == column
        todo.append((2 * node + 1, level + 1, part[~above], low, np.where(inner, split, high)))
        todo.append((2 * node + 2, level + 1, part[above], np.where(inner, split, low), high))
    return columns, splits, paths


def grow_joint_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> JointForest:
    """Isolate random samples of ``rows`` by random splits of random statistics."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    depth = math.ceil(math.log2(max(2, sample)))
    grown = [_isolate_jointly(rows[rng.choice(len(rows), sample, replace=False)], depth, rng) for _ in range(trees)]
    return JointForest(*map(np.array, zip(*grown)), max(_mean_path(sample), 1e-9))


Forests = list[tuple[int | None, IsolationForest | JointForest]]


def grow_forests(good: DataFrame, id_col: str, trees: int = 100, least: int = 256) -> Forests:
    """The forest over all ``rates`` of ``good``, and one per rate with two trees for each of the former's.

    Documents are dealt out to the trees by a hash of their id, and each tree
    grows in a task of its own. Every document goes to one tree at least, and to more while trees would
    have fewer than ``least`` documents; with no more than that in all, every tree has them all.
    """
    rows = good.count()
    if not rows:
        return []
    share = F.pmod(F.xxhash64(id_col), F.lit(trees)).cast("int")
    more = least / rows - 1 / trees
    tree = F.array(share)
    if more > 0:
        drawn = lambda t: (t == share) | (F.pmod(F.xxhash64(F.col(id_col), t), F.lit(10**6)) < (10**6 if rows <= least else int(more * 10**6)))
        tree = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), drawn)
    depth = math.ceil(math.log2(max(2, min(rows, least))))

    def grow(table: pa.Table) -> pa.Table:
        number = table["tree"][0].as_py()
        rates = np.array(table["rates"].to_pylist(), dtype=float)
        rng, normal = np.random.default_rng(number), max(_mean_path(len(rates)), 1e-9)
        columns, splits, paths = _isolate_jointly(rates, depth, rng)
        steps = [[_isolate(np.sort(values), depth, rng) for _ in range(2)] for values in rates.T]
        steps = [[(starts, lengths / normal) for starts, lengths in pair] for pair in steps]
        return pa.table({"tree": pa.array([number], pa.int32()), "grown": [pickle.dumps(((columns, splits, paths / normal), steps))]})

    dealt = good.select(F.explode(tree).alias("tree"), "rates")
    grown = dealt.groupBy("tree").applyInArrow(grow, "tree int, grown binary").collect()
    joint, steps = zip(*(pickle.loads(r["grown"]) for r in sorted(grown, key=lambda r: r["tree"])))
    single = [_step_forest([tree for pair in of_rate for tree in pair]) for of_rate in zip(*steps)]
    return [(None, JointForest(*map(np.array, zip(*joint)), 1.0)), *enumerate(single)]


def calibrate(good: np.ndarray, bad: np.ndarray, most_lost: float = 0.005) -> int | None:
    """The least step to reject, given how many rows score in each, so that at most the share ``most_lost`` of good rows is lost.

    A statistic that tells no bad rows from good ones rejects nothing: its
    threshold must catch ten times the share of bad rows that it may lose of
    good ones.
    """
    if not good.sum() or not bad.sum():
        return None
    beyond = int(np.searchsorted(np.cumsum(good), math.ceil((1 - most_lost) * good.sum()))) + 1
    if bad[beyond:].sum() <= 10 * most_lost * bad.sum():
        return None
    return beyond + int(np.flatnonzero(bad[beyond:])[0]) // 2


Judge = tuple[int | None, IsolationForest | JointForest, float]


def _scores(forest: IsolationForest | JointForest, rate: int | None, rates: np.ndarray) -> np.ndarray:
    return forest.score(rates if rate is None else rates[:, rate])


def _steps(forests: Forests, rates: np.ndarray) -> np.ndarray:
    """The step that each row scores in, one column per forest."""
    return np.array([np.minimum(_scores(forest, rate, rates) * STEPS, STEPS - 1) for rate, forest in forests]).astype(np.int64).T


def _choose(forests: Forests, count: Callable[[dict[int, int]], np.ndarray]) -> list[Judge]:
    """``(rate, forest, threshold)`` in turn: the forest that best rejects the bad rows left and spares the good ones.

    ``count`` takes the least rejected step of each forest chosen so far, and
    says how many rows they leave by forest, label and step. A forest's gain is the share of all bad
    rows it rejects, less twenty times the share of good rows. Those that gain less than a twentieth are left out.
    """
    chosen: dict[int, int] = {}
    left = count(chosen)
    n_bad, n_good = np.maximum(1, left[0].sum(axis=1))
    while True:
        best = 0.05, None, 0
        for n, (bad, good) in enumerate(left):
            step = calibrate(good, bad)
            if step is not None:
                best = max(best, (bad[step:].sum() / n_bad - 20 * good[step:].sum() / n_good, n, step), key=lambda b: b[0])
        _, n, step = best
        if n is None:
            return [(*forests[n], step / STEPS) for n, step in chosen.items()]
        chosen[n] = min(step, chosen.get(n, STEPS))
        left = count(chosen)


def choose_judges(rates: np.ndarray, labels: np.ndarray) -> list[Judge]:
    """Judges for rows in memory. All forests grow from good rows, so the share of bad ones does not matter."""
    good = rates[labels == 1]
    if not len(good):
        return []
    forests = [(None, grow_joint_forest(good)), *((rate, grow_forest(values)) for rate, values in enumerate(good.T))]
    steps = _steps(forests, rates)

    def count(chosen):
        left = np.all([steps[:, n] < step for n, step in chosen.items()] or [np.ones(len(steps), bool)], axis=0)
        return np.array([[np.bincount(of_forest[left & (labels == label)], minlength=STEPS) for label in (0, 1)] for of_forest in steps.T])

    return _choose(forests, count)


def learn_judges(labelled: DataFrame, id_col: str = "doc_id") -> list[Judge]:
    """Judges from all ``labelled`` documents, given with their ``label`` (0 or 1) and ``rates``.

    Trees grow and scores are counted in tasks; only trees and counts by step come together.
    """
    forests = grow_forests(labelled.where("label = 1"), id_col)
    if not forests:
        return []
    shared = labelled.sparkSession.sparkContext.broadcast(forests)
    score = lambda labels, rates: (labels, _steps(shared.value, np.array(rates, dtype=float)).tolist())
    scored = stored(map_batches(labelled.select("label", "rates"), score, {"label": "int", "steps": "array<int>"}), "labelled-scores")

    def count(chosen):
        left = scored
        for n, step in chosen.items():
            left = left.where(F.col("steps")[n] < step)
        found = np.zeros((len(forests), 2, STEPS), np.int64)
        for r in left.select("label", F.posexplode("steps").alias("forest", "step")).groupBy("forest", "label", "step").agg(F.count(F.lit(1)).alias("n")).collect():
            found[r["forest"], r["label"], r["step"]] = r["n"]
        return found

    return _choose(forests, count)


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: the id, the five counts, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated_percent`` percent of them
    repeated), ``anomaly`` (forest score) and ``kept``.

    Forests grow from all good labelled documents, and each has its own
    threshold, set by all labelled ones. ``anomaly`` is the highest score in
    proportion to its threshold; documents from 1 up are rejected.

    One row comes back per input row, repeated rows included; null and empty
    texts have zero counts and fail. Other columns are ignored.
    """
    counted = stored(count_statistics(documents, id_col, text_col), "text-statistics")
    known = training_labels(labels, label_col, id_col)
    labelled = counted.where(F.col("n_words") >= min_words).join(known, F.col(id_col) == F.col("chosen")).select(id_col, "label", "rates")
    judges = learn_judges(stored(labelled, "labelled-rates"), id_col)
    shared = documents.sparkSession.sparkContext.broadcast(judges)

    def judge(*columns):
        scores = np.zeros((1 + len(shared.value), len(columns[0])))
        for i, (rate, forest, threshold) in enumerate(shared.value):
            scores[i] = _scores(forest, rate, np.array(columns[-1], dtype=float)) / threshold
        return *columns[:-1], scores.max(axis=0).tolist()

    schema = {id_col: "bigint", **dict.fromkeys(COUNTS, "bigint"), "anomaly": "double"}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        map_batches(counted, judge, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < 1))
    )
