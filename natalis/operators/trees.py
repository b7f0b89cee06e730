"""Boosted trees and balanced forests, grown from sums over binned features.

A level of a tree needs only one thing of the training rows: for each node, feature and bin the
sum of their gradients. Rows lie in blocks, and these sums are added up over all blocks before
the splits are chosen. A table of up to ``BLOCK_ROWS`` rows is one block: a single task can
grow boosted trees on it, and several tasks those of a forest. More rows often repeat the same few coded answers: then Spark counts, for every
tree, how often its sample holds each distinct row, and tasks grow the trees on distinct rows with
their counts. Where distinct rows are many, all rows lie in many blocks:

* Boosted trees follow one another. Spark adds up the sums of every level, and their small total reaches the driver.
* Forest trees grow side by side and deep. Each tree's sums are added up, and its splits chosen, on an executor.

A boosted tree sees few features. Rows that are equal in those are merged before it grows, where that saves work.

Gradients are whole numbers (multiples of ``2 ** -24``) and rows are sampled by a hash of their
key, so the sums, and with them the trees, are the same however the rows are laid out.
"""

from __future__ import annotations

import heapq
import math
import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from natalis.operators.ranking import running_totals

BLOCK_ROWS = 500_000
DISTINCT_BYTES = 1 << 29  # memory for the distinct rows that a task grows trees on
BINS = 64
UNIT = 1 << 24
ROUNDS_STORED = 25  # rounds between two checkpoints of a large table
TREES_AT_ONCE = 50
HELD_OUT = 2  # added to the labels of rows that judge the trees


@dataclass(frozen=True)
class TreeSettings:
    """How trees grow. ``forest`` trees each see all positives and as many negatives, and a new draw
    of features at every node; boosted ones draw features once for each tree."""
    trees: int
    depth: int
    min_leaf: int = 1
    forest: bool = False
    rate: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    positive_weight: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    max_leaves: int = 1 << 30
    seed: int = 42


@dataclass
class Trees:
    """Fitted trees as arrays with a row for each tree. Node i has the children 2i + 1 and 2i + 2; rows
    whose ``feature`` is at most ``cut`` go to the first. ``feature`` is -1 at leaves."""
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    base: float
    mean: bool
    areas: list[float] | None = None  # the held-out PR area after each tree, if that was judged

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row (first axis) in each tree."""
        tree, node = np.arange(len(self.feature)), np.zeros((len(x), len(self.feature)), np.int64)
        row = np.arange(len(x))[:, None]
        while True:
            feature = self.feature[tree, node]
            inner = feature >= 0
            if not inner.any():
                return node
            node = np.where(inner, 2 * node + 1 + (x[row, feature] > self.cut[tree, node]), node)

    def staged(self, x: np.ndarray) -> np.ndarray:
        """Probability of a positive after each tree."""
        values = self.value[np.arange(len(self.feature)), self.leaves(x)]
        return 1 / (1 + np.exp(-(self.base + values.cumsum(axis=1))))

    def probability(self, x: np.ndarray) -> np.ndarray:
        values = self.value[np.arange(len(self.feature)), self.leaves(x)]
        return values.mean(axis=1) if self.mean else 1 / (1 + np.exp(-(self.base + values.cumsum(axis=1)[:, -1])))

    def first(self, n: int) -> Trees:
        """The model after ``n`` trees."""
        return replace(self, areas=self.areas and self.areas[:n], **{c: getattr(self, c)[:n] for c in ("feature", "cut", "value", "gain", "rows")})

    def importances(self, n_features: int) -> list[float]:
        """Each feature's part of the gain: of all splits in a forest, of its mean split in boosted trees,
        where later trees repeat small ones. Equal parts if there are no splits."""
        inner = self.feature >= 0
        total = np.bincount(self.feature[inner], self.gain[inner], n_features)
        if not self.mean:
            total = total / np.maximum(np.bincount(self.feature[inner], minlength=n_features), 1)
        return (total / total.sum() if total.sum() else np.full(n_features, 1 / n_features)).tolist()


def _mixed(key: np.ndarray, salt: int) -> np.ndarray:
    """A new 64-bit hash of each key for every salt (the finaliser of SplitMix64)."""
    x = key + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2 ** 64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _in_boosted_sample(key: np.ndarray, number: int, s: TreeSettings) -> np.ndarray:
    """Which rows a boosted tree sees."""
    return _mixed(key, s.seed + number) <= np.uint64(min(int(s.row_share * 2.0 ** 64), 2 ** 64 - 1))


def _in_balanced_sample(key: np.ndarray, positive: np.ndarray, salt: int, limit: np.uint64) -> np.ndarray:
    """Which rows a forest tree sees: all positives, and the negatives whose hash is at most the limit."""
    return positive | (_mixed(key, salt) <= limit)


@dataclass
class Drawn:
    """The rows that a growing boosted tree sees, and the node that each has reached. If rows that are equal
    in the tree's features are merged, ``cell`` is the merged row of each row of the block."""
    number: int
    rows: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    bins: np.ndarray
    node: np.ndarray
    times: np.ndarray | None = None
    cell: np.ndarray | None = None
    level: int = 0

    def descend(self, tree: dict, level: int) -> np.ndarray:
        for _ in range(self.level, level):
            self.node = _next(tree, self.node, self.bins)
        self.level = level
        return self.node


def _next(tree: dict, node: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Each row's node one level further down, or the same at a leaf. ``bins`` has a row for each feature."""
    feature = tree["feature"][node]
    down = 2 * node + 1 + (bins.ravel()[np.maximum(feature, 0) * bins.shape[1] + np.arange(len(node))] > tree["bin"][node])
    return np.where(feature >= 0, down, node)


class Block:
    """Some training rows: binned features, label, hashed key and the boosted margin so far.

    Distinct rows have no key; ``counts`` gives for each new tree how often its sample holds them."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, key: np.ndarray | None, counts: Iterator[np.ndarray] | None = None):
        self.bins, self.label, self.key, self.counts = np.ascontiguousarray(bins.T), label.astype(bool), key, counts
        self.widths = self.bins.max(axis=1, initial=0).astype(np.int64) + 1
        self.margin, self.done = np.zeros(len(bins)), 0
        self.drawn: Drawn | None = None  # the sample of the tree that is growing

    def _merged(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Each row's number among those that differ in some features, and the bins of these; None if they may be too many."""
        sizes = self.widths[features]
        if math.prod(sizes.tolist()) > len(self.label):
            return None
        code = np.zeros(len(self.label), np.int64)
        for feature, size in zip(features, sizes):
            code *= size
            code += self.bins[feature]
        found = np.zeros(math.prod(sizes.tolist()), bool)
        found[code] = True
        bins = np.zeros((len(self.bins), np.count_nonzero(found)), np.uint8)
        bins[features] = np.unravel_index(np.flatnonzero(found), sizes)
        return (found.cumsum() - 1)[code], bins

    def _sample(self, number: int, s: TreeSettings, base: float, features: np.ndarray) -> Drawn:
        """Rows that a boosted tree sees, their gradients and their curvatures: the same for all its levels."""
        if self.drawn is None or self.drawn.number != number:
            times = None
            if self.counts is None:
                rows = np.flatnonzero(_in_boosted_sample(self.key, number, s))
            else:
                times = next(self.counts)
                rows = np.flatnonzero(times)
                times = times[rows].astype(float)
            chance = 1 / (1 + np.exp(-(base + self.margin[rows])))
            weight = np.where(self.label[rows], s.positive_weight, 1.0) * UNIT
            gradient, curvature = np.rint(weight * (chance - self.label[rows])), np.rint(weight * chance * (1 - chance))
            if times is not None:
                gradient, curvature = gradient * times, curvature * times
            merged = self._merged(features)
            if merged is not None:
                cell, bins = merged
                gradient, curvature, times = (np.bincount(cell[rows], x, bins.shape[1]) for x in (gradient, curvature, times))
                self.drawn = Drawn(number, rows, gradient, curvature, bins, np.zeros(bins.shape[1], np.int64), times, cell)
                return self.drawn
            self.drawn = Drawn(number, rows, gradient, curvature, self.bins[:, rows], np.zeros(len(rows), np.int64), times)
        return self.drawn

    def _nodes(self, tree: dict, rows: np.ndarray) -> np.ndarray:
        bins, node = self.bins[:, rows], np.zeros(len(rows), np.int64)
        while (tree["feature"][node] >= 0).any():
            node = _next(tree, node, bins)
        return node

    def caught_up(self, trees: list[dict], first: int = 0) -> Block:
        """Add the trees that the margin lacks; ``trees`` begin with number ``first``."""
        for number in range(self.done, first + len(trees)):
            tree, rest = trees[number - first], np.ones(len(self.margin), bool)
            if self.drawn is not None and self.drawn.number == number:
                # The tree's own rows are at a leaf, or below one if splits were taken back since.
                value = tree["value"][_leaf_above(tree)[self.drawn.descend(tree, self.drawn.level + 1)]]
                if self.drawn.cell is not None:
                    self.margin += value[self.drawn.cell]
                    self.done += 1
                    continue
                self.margin[self.drawn.rows] += value
                rest[self.drawn.rows] = False
            rows = np.flatnonzero(rest)
            self.margin[rows] += tree["value"][self._nodes(tree, rows)]
            self.done += 1
        return self

    def gradient_sums(self, tree: dict, number: int, level: int, features: np.ndarray, s: TreeSettings, base: float,
                      wanted: np.ndarray) -> np.ndarray:
        """Gradients, curvatures and rows by node of the level, feature and bin, for the nodes ``wanted``."""
        own = self._sample(number, s, base, features)
        node = own.descend(tree, level) - (2 ** level - 1)
        live = slice(None) if wanted.all() and (node >= 0).all() else np.flatnonzero((node >= 0) & wanted[node])
        first, gradient, curvature = node[live] * BINS, own.gradient[live], own.curvature[live]
        times = None if own.times is None else own.times[live]
        out = np.empty((3, 2 ** level, len(features), BINS), np.int64)
        for i, feature in enumerate(features):
            cells = first + own.bins[feature][live]
            for total, values in zip(out, (gradient, curvature, times)):
                total[:, i] = np.bincount(cells, values, 2 ** level * BINS).reshape(-1, BINS)
        return out

    def digit_counts(self, salts: range, prefixes: np.ndarray, digit: int) -> np.ndarray:
        """For each tree the negatives whose hash begins with its prefix, by the next eight bits."""
        key, out = self.key[~self.label], []
        for salt, prefix in zip(salts, prefixes):
            mixed = _mixed(key, salt)
            same = mixed >> np.uint64(64 - 8 * digit) == prefix if digit else np.ones(len(key), bool)
            out.append(np.bincount((mixed[same] >> np.uint64(56 - 8 * digit) & np.uint64(255)).astype(np.int64), minlength=256))
        return np.array(out, np.int64)

    def class_sums(self, trees: list[dict], salts: range, limits: np.ndarray, level: int, drawn: list[np.ndarray]) -> np.ndarray:
        """For each tree, the negatives and positives of its sample by node of the level, drawn feature and bin."""
        out = []
        for tree, salt, limit, features in zip(trees, salts, limits, drawn):
            times = None if self.counts is None else next(self.counts)
            rows = np.flatnonzero(_in_balanced_sample(self.key, self.label, salt, limit) if times is None else times)
            node = self._nodes(tree, rows) - (2 ** level - 1)
            rows, node = rows[node >= 0], node[node >= 0]
            own, k = features[node], features.shape[1]
            cells = ((node[:, None] * k + np.arange(k)) * BINS + self.bins[own, rows[:, None]]) * 2 + self.label[rows, None]
            each = None if times is None else np.repeat(times[rows], k)
            out.append(np.bincount(cells.ravel(), each, 2 ** level * k * BINS * 2).reshape(2 ** level, k, BINS, 2))
        return np.array(out, np.int64)


Total = Callable[[Callable[[Block], np.ndarray]], np.ndarray]  # applies a function to all blocks and adds up
#: The same where the first axis counts trees: each tree's total goes to the second function, and its results are returned.
ForEach = Callable[[Callable[[Block], np.ndarray], Callable[[int, np.ndarray], dict]], list[dict]]


def _leaf_above(tree: dict) -> np.ndarray:
    """For each node the leaf at which a row on its way there stops."""
    stop = np.arange(len(tree["feature"]))
    for i in range(1, len(stop)):
        above = stop[(i - 1) // 2]
        if tree["feature"][above] < 0:
            stop[i] = above
    return stop


def _empty(depth: int) -> dict:
    n = 2 ** (depth + 1) - 1
    return {"feature": np.full(n, -1), "bin": np.zeros(n, np.int64), "value": np.zeros(n), "gain": np.zeros(n), "rows": np.zeros(n, np.int64)}


def _split(tree: dict, level: int, left: np.ndarray, every: np.ndarray, gain: np.ndarray, feature_of: np.ndarray,
           value: Callable[[np.ndarray], np.ndarray]) -> None:
    """Split the nodes of a level where that gains. ``left`` and ``every`` hold sums (rows last) for
    each node, feature and cut; the first of equal cuts wins."""
    flat = gain.reshape(len(gain), -1)
    best, nodes = flat.argmax(axis=1), np.arange(len(gain))
    first = 2 ** level - 1
    if level == 0:
        tree["value"][0], tree["rows"][0] = value(every[:, :, 0, 0])[0], every[-1, 0, 0, 0]
    for i in np.flatnonzero(flat[nodes, best] > 1e-9).tolist():
        j, cut = divmod(int(best[i]), gain.shape[2])
        node, sides = first + i, (left[:, i, j, cut], every[:, i, j, 0] - left[:, i, j, cut])
        tree["feature"][node], tree["bin"][node], tree["gain"][node] = feature_of[i, j], cut, flat[i, best[i]]
        for child, side in enumerate(sides, 2 * node + 1):
            tree["value"][child], tree["rows"][child] = value(side[:, None])[0], side[-1]


def _keep_best(tree: dict, max_leaves: int) -> None:
    """Keep the splits that growing leaf by leaf, most gain first, would have made."""
    open_nodes, kept = [(-tree["gain"][0], 0)], set()
    while open_nodes and len(kept) < max_leaves - 1:
        _, node = heapq.heappop(open_nodes)
        if tree["feature"][node] >= 0:
            kept.add(node)
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(open_nodes, (-tree["gain"][child], child))
    tree["feature"][[i for i in range(len(tree["feature"])) if i not in kept]] = -1


def stopping_round(values: Sequence[float], patience: int, limit: int) -> int | None:
    """The best round, counted from 1, when boosting ends after ``patience`` rounds without a
    better value or at ``limit`` rounds; None when ``values`` end before that."""
    best, at = -math.inf, 0
    for i, value in enumerate(values, 1):
        if value > best:
            best, at = value, i
        elif i - at >= patience:
            return at
    return at if len(values) >= limit else None


def average_precision(score: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> float:
    """PR area of rows with a score and their numbers of positives and negatives; 0 if a class is missing."""
    if not pos.sum() or not neg.sum():
        return 0.0
    order = np.argsort(-score)
    last = np.flatnonzero(np.diff(score[order], append=np.inf))  # of each run of equal scores
    found, rows = pos[order].cumsum()[last], (pos + neg)[order].cumsum()[last]
    return float((np.diff(found, prepend=0) * found / rows).sum() / pos.sum())


class Judge:
    """Held-out rows, merged where they are equal, that say when boosting no longer gains."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, n: np.ndarray, patience: int):
        code = np.frombuffer(np.ascontiguousarray(bins).tobytes(), f"V{bins.shape[1]}") if len(bins) else np.zeros(0, "V1")
        _, first, own = np.unique(code, return_index=True, return_inverse=True)
        self.block, self.patience, self.areas = Block(bins[first], label[first], None), patience, []
        self.pos, self.neg = (np.bincount(own, n * (label == y), len(first)) for y in (1, 0))

    def ended(self, trees: list[dict], base: float, limit: int) -> bool:
        """Whether boosting ends with these trees."""
        if not len(self.pos):
            return True
        for number in range(len(self.areas), len(trees)):
            self.block.caught_up(trees[:number + 1])
            # Equal areas may differ in their last digits by the order of summing.
            self.areas.append(round(average_precision(1 / (1 + np.exp(-(base + self.block.margin))), self.pos, self.neg), 12))
        return stopping_round(self.areas, self.patience, limit) is not None


def _boost(total: Total, advance: Callable[[list[dict]], None], n_features: int, base: float, s: TreeSettings,
           begin: Sequence[dict] = (), judge: Judge | None = None) -> list[dict]:
    trees = list(begin)
    n_drawn = max(1, int(s.feature_share * n_features))

    def strength(sums: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(sums[0] / UNIT) - s.l1, 0)

    def score(sums: np.ndarray) -> np.ndarray:
        return strength(sums) ** 2 / (sums[1] / UNIT + s.l2 + 1e-12)

    def value(sums: np.ndarray) -> np.ndarray:
        return -s.rate * np.sign(sums[0]) * strength(sums) / (sums[1] / UNIT + s.l2 + 1e-12)

    for number in range(len(trees), s.trees):
        features = np.sort(np.random.default_rng((s.seed, number)).permutation(n_features)[:n_drawn])
        tree, wanted, above = _empty(s.depth), np.ones(1, bool), None
        for level in range(s.depth):
            if level:
                # Only the smaller side of each split is summed: the other one is what remains of their parent.
                split = np.flatnonzero(tree["feature"][2 ** (level - 1) - 1:2 ** level - 1] >= 0)
                sides = tree["rows"][2 ** level - 1:2 ** (level + 1) - 1].reshape(-1, 2)[split]
                small, wanted = 2 * split + sides.argmin(axis=1), np.zeros(2 ** level, bool)
                wanted[small] = True
            sums = total(lambda block: block.gradient_sums(tree, number, level, features, s, base, wanted))
            if level:
                sums[:, small ^ 1] = above[:, split] - sums[:, small]
            above = sums
            left, every = sums.cumsum(axis=-1)[..., :-1], sums.sum(axis=-1, keepdims=True)
            allowed = (left[2] >= s.min_leaf) & (every[2] - left[2] >= s.min_leaf)
            gain = np.where(allowed, score(left) + score(every - left) - score(every), 0)
            _split(tree, level, left, every, gain, np.tile(features, (2 ** level, 1)), value)
            if not (tree["feature"][2 ** level - 1:2 ** (level + 1) - 1] >= 0).any():
                break
        _keep_best(tree, s.max_leaves)
        trees.append(tree)
        advance(trees)
        if judge is not None and judge.ended(trees, base, s.trees):
            break
    return trees


def _sample_limits(total: Total, salts: range, pos: int, neg: int) -> np.ndarray:
    """The hash of the last negative that each forest tree draws, found eight bits at a time."""
    limits, wanted = np.zeros(len(salts), np.uint64), np.full(len(salts), min(pos, neg))
    for digit in range(8 if min(pos, neg) else 0):
        counts = total(lambda block: block.digit_counts(salts, limits, digit)).cumsum(axis=1)
        found = (counts < wanted[:, None]).sum(axis=1)
        wanted = wanted - np.where(found, counts[np.arange(len(salts)), found - 1], 0)
        limits = limits << np.uint64(8) | found.astype(np.uint64)
    return limits


def _side_by_side(for_each: ForEach, salts: range, limits: np.ndarray, n_features: int, s: TreeSettings) -> list[dict]:
    """Grow some trees of a forest together, level by level."""
    n_drawn, trees = max(1, int(math.sqrt(n_features))), [_empty(s.depth) for _ in salts]
    for level in range(s.depth):
        drawn = [np.random.default_rng((s.seed, salt, level)).random((2 ** level, n_features)).argsort(axis=1)[:, :n_drawn] for salt in salts]

        def split(i: int, sums: np.ndarray) -> dict:
            own = np.stack([sums[..., 1], sums.sum(axis=-1)])  # positives, rows
            left, every = own.cumsum(axis=-1)[..., :-1], own.sum(axis=-1, keepdims=True)
            right = every - left
            allowed = (left[1] >= s.min_leaf) & (right[1] >= s.min_leaf)
            squares = [x[0] ** 2 / np.maximum(x[1], 1) for x in (left, right, every)]
            gain = np.where(allowed, 2 * (squares[0] + squares[1] - squares[2]), 0)  # Gini impurity times rows
            _split(trees[i], level, left, every, gain, drawn[i], lambda x: x[0] / np.maximum(x[1], 1))
            return trees[i]

        trees = for_each(lambda block: block.class_sums(trees, salts, limits, level, drawn), split)
    return trees


def _balanced_forest(total: Total, for_each: ForEach, n_features: int, pos: int, neg: int, s: TreeSettings) -> list[dict]:
    grown: list[dict] = []
    for start in range(0, s.trees, TREES_AT_ONCE):
        salts = range(s.seed + start, s.seed + min(start + TREES_AT_ONCE, s.trees))
        grown += _side_by_side(for_each, salts, _sample_limits(total, salts, pos, neg), n_features, s)
    return grown


def _forest_tree(bins: np.ndarray, label: np.ndarray, times: np.ndarray, number: int, s: TreeSettings) -> dict:
    """One tree of a forest, whose sample holds each row so many times."""
    own, salts = np.flatnonzero(times), range(s.seed + number, s.seed + number + 1)
    block = Block(bins[own], label[own], None, repeat(times[own]))
    tree, = _side_by_side(lambda f, choose: [choose(0, f(block)[0])], salts, np.zeros(1, np.uint64), bins.shape[1], s)
    return tree


def bin_edges(rows: DataFrame, features: Column) -> list[np.ndarray]:
    """Per feature the highest value of each bin but the last: bins of about equal size, or one
    for each value where there are few."""
    counts = (rows.select(F.posexplode(features).alias("feature", "value")).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("one", F.lit(1)))
    sizes = counts.groupBy("feature").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))
    ranked = running_totals(counts, ["feature"], "value", ["n", "one"], descending=False).join(sizes, "feature")
    own_bin = F.when(F.col("values") <= BINS, F.col("cum_one") - 1).otherwise(F.floor((F.col("cum_n") - 1) * BINS / F.col("rows")))
    edges = ranked.groupBy("feature", own_bin.alias("bin")).agg(F.max("value").alias("edge")).orderBy("feature", "edge").collect()
    found: list[list[float]] = [[] for _ in range(1 + max((r["feature"] for r in edges), default=-1))]
    for r in edges:
        found[r["feature"]].append(r["edge"])
    return [np.array(e[:-1], float) for e in found]


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long number lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_trees(rows: DataFrame, key: Sequence[str], pos: int, neg: int, s: TreeSettings, *, features: Column | None = None,
              label: str = "label", block_rows: int = BLOCK_ROWS, begin: Trees | None = None,
              held_out: DataFrame | None = None, patience: int = 50) -> Trees:
    """Fit trees on rows with an array of numbers, ``features``, and a 0/1 ``label``. Boosting goes on from
    ``begin``, trees fitted to the same rows with the same settings, as if it had never stopped.

    With rows ``held_out``, boosting ends once their PR area has not risen for ``patience`` rounds, and the
    trees have their ``areas``. Only where too many rows differ, it pauses unjudged after twice as many rounds."""
    features = F.col("features") if features is None else features
    edges = bin_edges(rows, features)
    known = [] if begin is None else _binned(begin, edges)
    base = 0.0 if s.forest else math.log(max(pos * s.positive_weight, 0.5) / max(neg, 0.5))
    judged, areas = held_out is not None, None

    def binned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        parts = [(np.zeros((0, len(edges)), np.uint8), np.zeros(0, np.int32), np.zeros(0, np.uint64))]
        for batch in batches:
            x = matrix(batch.column("features"))
            bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)
            parts.append((bins, batch.column("label").to_numpy(), batch.column("key").to_numpy().view(np.uint64)))
        return map(np.concatenate, zip(*parts))

    def block_of(batches: Iterator[pa.RecordBatch]) -> Block:
        return Block(*binned_rows(batches)).caught_up(known)

    def code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, own_label, key = binned_rows(iter([batch]))
            code = np.column_stack([bins, own_label.astype(np.uint8)])
            ends = np.arange(len(code) + 1, dtype=np.int32) * code.shape[1]
            codes = pa.Array.from_buffers(pa.binary(), len(code), [None, pa.py_buffer(ends), pa.py_buffer(code.tobytes())])
            yield pa.RecordBatch.from_arrays([codes, pa.array(key.view(np.int64))], ["code", "key"])

    def grow_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, own_label, key = binned_rows(batches)
        judges = own_label >= HELD_OUT
        block = Block(bins[~judges], own_label[~judges], key[~judges]).caught_up(known)
        judge = Judge(bins[judges], own_label[judges] - HELD_OUT, np.ones(judges.sum()), patience) if judged else None
        yield _as_batch((_boost(lambda f: f(block), block.caught_up, len(edges), base, s, known, judge), judge and judge.areas))

    def grow_some(rows: Iterator[Row]) -> Iterator[tuple[int, bytes]]:
        for r in rows:
            bins, own_label, key = _unpacked(r["packed"])
            positive = own_label.astype(bool)
            for number in range(r["task"], s.trees, tasks):
                mixed, last = _mixed(key[~positive], s.seed + number), min(pos, neg) - 1
                limit = np.partition(mixed, last)[last] if last >= 0 else np.uint64(0)
                drawn = _in_balanced_sample(key, positive, s.seed + number, limit)
                yield number, _packed(_forest_tree(bins, positive, drawn.astype(np.int64), number, s))

    def store_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = [], 0
        for batch in batches:
            own.append(batch)
            n += len(batch)
            if n >= block_rows:
                yield _as_batch(block_of(own))
                own, n = [], 0
        if own:
            yield _as_batch(block_of(own))

    narrow = every = rows.select(features.alias("features"), F.col(label).cast("int").alias("label"), F.xxhash64(*key).alias("key"))
    if judged:
        every = narrow.unionByName(held_out.select(
            features.alias("features"), (F.col(label).cast("int") + HELD_OUT).alias("label"), F.lit(0).cast("long").alias("key")))
    blocks, spread = -(-(pos + neg) // block_rows), 2 * rows.sparkSession.sparkContext.defaultParallelism
    stored = narrow.repartition(min(blocks, spread)).mapInArrow(store_block, "packed binary")
    tasks = min(spread, s.trees) if s.forest else 1
    if blocks <= 1 and s.forest:
        # The binned rows are small: every task gets them all and grows some of the trees.
        whole = narrow.coalesce(1).mapInArrow(lambda batches: iter([_as_batch(tuple(binned_rows(batches)))]), "packed binary")
        copies = whole.select("packed", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task")).repartitionById(tasks, F.col("task"))
        trees = _in_order(copies.rdd.mapPartitions(grow_some).collect())
    elif blocks <= 1:
        trees, areas = _fetched(every.coalesce(1).mapInArrow(grow_here, "packed binary"))
    elif _few_are_distinct(coded := every.mapInArrow(code_rows, "code binary, key long"), pos + neg, len(edges)):
        salts = range(s.seed, s.seed + s.trees)
        limits = _grow_on_blocks(stored, lambda total, for_each, advance: _sample_limits(total, salts, pos, neg)) if s.forest else None
        # Equal rows meet in one part.
        counted = coded.repartition(spread, "code").mapInArrow(
            lambda batches: _count_equal(batches, len(edges) + 1, s, len(known), limits, tasks), "task int, tree int, part int, packed binary")
        trees, areas = _grow_on_counts(counted, tasks, len(edges), base, s, known, patience if judged else None)
    else:
        if judged:
            s = replace(s, trees=min(s.trees, len(known) + 2 * patience))
        trees = _grow_on_blocks(stored, lambda total, for_each, advance: (
            _balanced_forest(total, for_each, len(edges), pos, neg, s) if s.forest else _boost(total, advance, len(edges), base, s, known)))
    stacked = {c: np.stack([t[c] for t in trees]) for c in ("feature", "bin", "value", "gain", "rows")}
    padded = np.full((len(edges), BINS), np.inf)
    for i, e in enumerate(edges):
        padded[i, :len(e)] = e
    return Trees(stacked["feature"], padded[stacked["feature"], stacked["bin"]], stacked["value"], stacked["gain"], stacked["rows"], base, s.forest,
                 areas)


def _few_are_distinct(coded: DataFrame, n: int, n_features: int) -> bool:
    """Whether many rows are equal once binned, and the distinct ones fit into a task."""
    distinct = coded.agg(F.approx_count_distinct("code")).first()[0]
    return distinct <= 0.75 * n and distinct * (2 * n_features + 60) <= DISTINCT_BYTES


def _count_equal(batches: Iterator[pa.RecordBatch], width: int, s: TreeSettings, first: int, limits: np.ndarray | None,
                 tasks: int) -> Iterator[pa.RecordBatch]:
    """The distinct rows of a part, for each task that grows trees (as tree -1), and how often every tree from
    number ``first`` on has each of them in its sample. Trees that see all rows need no counts of their own.
    Distinct rows that judge the trees come as tree -2."""
    part = TaskContext.get().partitionId()

    def found(task: int, tree: int, value: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([x], pa.int32()) for x in (task, tree, part)), pa.array([_packed(value)], pa.binary())],
                                          ["task", "tree", "part", "packed"])

    parts = [(b"".join(b.column("code").to_pylist()), b.column("key").to_numpy().view(np.uint64)) for b in batches if len(b)]
    if not parts:
        return
    code, key = np.frombuffer(b"".join(p[0] for p in parts), f"V{width}"), np.concatenate([p[1] for p in parts])
    judges = np.frombuffer(code.tobytes(), np.uint8).reshape(-1, width)[:, -1] >= HELD_OUT
    if judges.any():
        codes, n = np.unique(code[judges], return_counts=True)
        distinct = np.frombuffer(codes.tobytes(), np.uint8).reshape(-1, width)
        yield found(0, -2, (distinct[:, :-1], distinct[:, -1] - HELD_OUT, n))
        code, key = code[~judges], key[~judges]
    codes, own, n = np.unique(code, return_inverse=True, return_counts=True)
    distinct = np.frombuffer(codes.tobytes(), np.uint8).reshape(-1, width)
    positive = distinct[own, -1].astype(bool)
    for task in range(tasks):
        yield found(task, -1, (distinct[:, :-1], distinct[:, -1], n))
    for number in range(first, s.trees if s.forest or s.row_share < 1 else first):
        drawn = _in_balanced_sample(key, positive, s.seed + number, limits[number]) if s.forest else _in_boosted_sample(key, number, s)
        times = np.bincount(own[drawn], minlength=len(codes))
        yield found(number * tasks // s.trees, number, times.astype(np.min_scalar_type(int(times.max(initial=0)))))


def _grow_on_counts(counted: DataFrame, tasks: int, n_features: int, base: float, s: TreeSettings, known: list[dict],
                    patience: int | None) -> tuple[list[dict], list[float] | None]:
    """Grow trees on distinct rows: boosted ones in one task, those of a forest in several. With a ``patience``,
    held-out rows judge boosted trees, and their areas are returned too."""
    def joined(parts: Iterator[Row]) -> Iterator[np.ndarray]:
        return map(np.concatenate, zip(*(_unpacked(r["packed"]) for r in parts)))

    def grow(rows: Iterator[Row]) -> Iterator[tuple[int, bytes]]:
        for _, of_task in groupby(rows, lambda r: r["task"]):
            by_tree, judge = groupby(of_task, lambda r: r["tree"]), None
            kind, parts = next(by_tree)
            if kind == -2:
                judge = Judge(*joined(parts), patience)
                _, parts = next(by_tree)
            elif patience is not None:
                judge = Judge(np.zeros((0, n_features), np.uint8), np.zeros(0, np.uint8), np.zeros(0), patience)
            bins, label, n = joined(parts)
            samples = ((number, np.concatenate([_unpacked(r["packed"]) for r in parts])) for number, parts in by_tree)
            if s.forest:
                for number, times in samples:
                    yield number, _packed(_forest_tree(bins, label, times, number, s))
            else:
                block = Block(bins, label, None, (times for _, times in samples) if s.row_share < 1 else repeat(n)).caught_up(known)
                yield from enumerate(map(_packed, _boost(lambda f: f(block), block.caught_up, n_features, base, s, known, judge)))
                if judge is not None:
                    yield -1, _packed(judge.areas)

    grown = counted.repartitionById(tasks, F.col("task")).sortWithinPartitions("task", "tree", "part").rdd.mapPartitions(grow).collect()
    trees = _in_order(grown)
    return (trees, None) if patience is None else (trees[1:], trees[0])


def _binned(trees: Trees, edges: list[np.ndarray]) -> list[dict]:
    """Fitted trees as they were while they grew."""
    cuts = np.zeros(trees.feature.shape, np.int64)
    for i, e in enumerate(edges):
        own = trees.feature == i
        cuts[own] = np.searchsorted(e, trees.cut[own])
    return [dict(zip(("feature", "bin", "value", "gain", "rows"), t)) for t in zip(trees.feature, cuts, trees.value, trees.gain, trees.rows)]


def _packed(value: object) -> bytes:
    """Compressed: most cells of a deep level, and most nodes of a deep tree, are empty."""
    return zlib.compress(pickle.dumps(value), 1)


def _unpacked(part: bytes) -> object:
    return pickle.loads(zlib.decompress(part))


def _in_order(grown: list[tuple[int, bytes]]) -> list[dict]:
    return [_unpacked(tree) for _, tree in sorted(grown)]


def _as_batch(value: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([_packed(value)], pa.binary())], ["packed"])


def _fetched(grown: DataFrame) -> tuple[list[dict], list[float] | None]:
    return _unpacked(grown.toArrow().column("packed")[0].as_py())


def _added_up(parts: Iterator[np.ndarray]) -> list[np.ndarray]:
    """The sum of some arrays, or nothing if there are none."""
    total = None
    for part in parts:
        total = part if total is None else total + part
    return [] if total is None else [total]


def _grow_on_blocks(stored: DataFrame, grow: Callable[[Total, ForEach, Callable[[list[dict]], None]], list[dict]]) -> list[dict]:
    """Grow trees on many blocks. Every boosted tree is added to the blocks' margins once; they are checkpointed
    every few rounds."""
    blocks = stored.rdd.map(lambda r: _unpacked(r["packed"])).persist(StorageLevel.MEMORY_AND_DISK)
    older = None

    def total(sums: Callable[[Block], np.ndarray]) -> np.ndarray:
        by_task = blocks.mapPartitions(lambda part: [_packed(x) for x in _added_up(map(sums, part))])
        return _unpacked(by_task.repartition(1).mapPartitions(lambda parts: [_packed(x) for x in _added_up(map(_unpacked, parts))]).first())

    def for_each(sums: Callable[[Block], np.ndarray], choose: Callable[[int, np.ndarray], dict]) -> list[dict]:
        by_tree = blocks.mapPartitions(lambda part: [(i, _packed(own)) for x in _added_up(map(sums, part)) for i, own in enumerate(x)])
        chosen = by_tree.groupByKey(blocks.getNumPartitions()).map(lambda t: (t[0], _packed(choose(t[0], *_added_up(map(_unpacked, t[1])))))).collect()
        return [_unpacked(tree) for _, tree in sorted(chosen)]

    def advance(trees: list[dict]) -> None:
        nonlocal blocks, older
        if older is not None:
            older.unpersist()
        new, start, older = trees[-1:], len(trees) - 1, blocks
        # The next tree's first level stores these blocks; until then they are made from the older ones.
        blocks = older.map(lambda block: block.caught_up(new, start)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % ROUNDS_STORED == 0:
            blocks.checkpoint()

    try:
        return grow(total, for_each, advance)
    finally:
        for each in (blocks, older):
            if each is not None:
                each.unpersist()
