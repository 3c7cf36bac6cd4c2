"""A binary Gini classification tree, grown best-first.

Growth follows the scheme of PLANET (Panda et al., VLDB 2009): the data never leaves the executors; the driver
holds only the tree and, per pass, the best split of each open node (``segmint.operators.splits``).

1. A pass finds the best split of every open node. Missing values (null or NaN) are tried on both sides of each
   threshold, and against all present values. Where a node saw none, they follow the larger side.
2. Best-first growth with a leaf cap is replayed on the driver over the known splits: the frontier node whose split
   lowers the row-weighted impurity most is split next, for at most ``max_leaves - 1`` splits. Children of chosen
   splits whose best split is not yet known are evaluated in the next pass, and the replay is repeated until it
   meets no unknown node; that takes at most ``max_depth`` passes.
3. Nodes are numbered in the order of growth: the root is 0 and the two children of the k-th split are ``2k - 1``
   (left, ``x <= threshold``) and ``2k`` (right). Exact ties go to the lower number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from segmint.functions import nan_to_null
from segmint.operators.splits import BINS, Route, Split, best_splits, bin_edges, binned_rows, quality
from segmint.session import checkpoint_root


def gini(n: float, p: float) -> float:
    if n <= 0:
        return 0.0
    q = p / n
    return 1.0 - q * q - (1.0 - q) * (1.0 - q)


def long_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as (``f`` index, ``v`` double) rows. Per-feature statistics then need only a few
    aggregate expressions grouped by ``f`` instead of one expression per feature, and the work
    spreads over features."""
    cells = F.array(*[F.struct(F.lit(i).alias("f"), F.col(f"`{c}`").cast("double").alias("v")) for i, c in enumerate(features)])
    return df.select(F.inline(cells))


def usable_features(df: DataFrame, features: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``features`` into those with no null or NaN value and those with some."""
    v = F.col("v")
    rows = long_values(df, features).groupBy("f").agg(F.count_if(v.isNull() | F.isnan(v)).alias("bad")).collect()
    bad_ids = {r["f"] for r in rows if r["bad"] > 0}
    good = [f for i, f in enumerate(features) if i not in bad_ids]
    bad = [f for i, f in enumerate(features) if i in bad_ids]
    return good, bad


# --------------------------------------------------------------------------------------------
# Tree model


@dataclass
class NodeStats:
    n: int
    p: int
    depth: int
    split: Split | None = None
    evaluated: bool = True

    def decrease(self) -> Fraction:
        """By how much the split lowers the impurity, weighted by rows; exact but for a constant factor."""
        return quality(self.split.rows, self.split.total, self.n, self.p) - Fraction(self.p * self.p, self.n)


@dataclass
class TreeModel:
    """A fitted tree: parallel arrays indexed by node id (scikit-learn numbering)."""

    features: list[str]
    left: list[int]
    right: list[int]
    feature: list[int | None]
    threshold: list[float | None]
    samples: list[int]
    positives: list[int]
    depth: list[int]
    missing_left: list[bool | None]  # side that null and NaN take
    excluded: list[str] = field(default_factory=list)  # features that hold a single value

    @property
    def node_count(self) -> int:
        return len(self.left)

    def is_leaf(self, node: int) -> bool:
        return self.left[node] < 0

    def leaves(self) -> list[int]:
        return [i for i in range(self.node_count) if self.is_leaf(i)]

    def prob_1(self, node: int) -> float:
        return self.positives[node] / self.samples[node] if self.samples[node] else 0.0

    def impurity(self, node: int) -> float:
        return gini(self.samples[node], self.positives[node])

    def first_leaves(self, max_leaves: int) -> TreeModel:
        """The tree as it was when growth had made ``max_leaves`` leaves: nodes are numbered in the order of growth."""
        size = min(self.node_count, 2 * max_leaves - 1)
        split = [0 < child < size for child in self.left[:size]]
        cut = lambda values, none: [v if s else none for v, s in zip(values, split, strict=False)]
        return TreeModel(
            self.features, cut(self.left, -1), cut(self.right, -1), cut(self.feature, None), cut(self.threshold, None),
            self.samples[:size], self.positives[:size], self.depth[:size], cut(self.missing_left, None), self.excluded,
        )

    def ancestor(self, leaf: int, nodes: int) -> int:
        """The leaf that the rows of ``leaf`` reached when the tree had ``nodes`` nodes."""
        return max(node for node in [*(n for n, _ in self.path(leaf)), leaf] if node < nodes)

    def path(self, leaf: int) -> list[tuple[int, bool]]:
        """(node, went_left) from the root down to ``leaf`` (the leaf itself excluded)."""
        parent: dict[int, tuple[int, bool]] = {}
        for i in range(self.node_count):
            if not self.is_leaf(i):
                parent[self.left[i]] = (i, True)
                parent[self.right[i]] = (i, False)
        steps = []
        node = leaf
        while node in parent:
            node, went_left = parent[node]
            steps.append((node, went_left))
        return steps[::-1]

    # -- persistence as a node table ---------------------------------------------------------

    NODE_SCHEMA = StructType(
        [
            StructField("node_id", IntegerType(), False),
            StructField("depth", IntegerType(), False),
            StructField("left_child", IntegerType(), False),
            StructField("right_child", IntegerType(), False),
            StructField("feature", StringType(), True),
            StructField("feature_index", IntegerType(), True),
            StructField("threshold", DoubleType(), True),
            StructField("missing_left", BooleanType(), True),
            StructField("impurity", DoubleType(), False),
            StructField("samples", LongType(), False),
            StructField("positives", LongType(), False),
            StructField("prob_1", DoubleType(), False),
            StructField("is_leaf", BooleanType(), False),
        ]
    )

    def node_rows(self) -> list[tuple]:
        rows = []
        for i in range(self.node_count):
            f = self.feature[i]
            rows.append(
                (
                    i,
                    self.depth[i],
                    self.left[i],
                    self.right[i],
                    self.features[f] if f is not None else None,
                    f,
                    self.threshold[i],
                    self.missing_left[i],
                    self.impurity(i),
                    self.samples[i],
                    self.positives[i],
                    self.prob_1(i),
                    self.is_leaf(i),
                )
            )
        return rows

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.node_rows(), self.NODE_SCHEMA)

    @classmethod
    def from_node_table(cls, nodes: DataFrame, features: Sequence[str] | None = None) -> TreeModel:
        """Rebuild a model from its node table (a few hundred rows at most)."""
        rows = sorted(nodes.collect(), key=lambda r: r["node_id"])
        names: list[str] = list(features) if features is not None else []
        if not names:
            seen = {}
            for r in rows:
                if r["feature"] is not None:
                    seen[r["feature_index"]] = r["feature"]
            names = [seen.get(i, f"_unused{i}") for i in range(max(seen, default=-1) + 1)]
        return cls(
            features=names,
            left=[r["left_child"] for r in rows],
            right=[r["right_child"] for r in rows],
            feature=[r["feature_index"] for r in rows],
            threshold=[r["threshold"] for r in rows],
            samples=[r["samples"] for r in rows],
            positives=[r["positives"] for r in rows],
            depth=[r["depth"] for r in rows],
            missing_left=[r["missing_left"] for r in rows],
        )

    # -- scoring expressions -----------------------------------------------------------------

    def leaf_expr(self) -> Column:
        """Node id of the leaf a row reaches, from the raw feature values. Every row reaches one."""

        def build(node: int) -> Column:
            if self.is_leaf(node):
                return F.lit(node)
            x = nan_to_null(F.col(f"`{self.features[self.feature[node]]}`").cast("double"))
            left = _goes_left(x, self.threshold[node], self.missing_left[node])
            return F.when(left, build(self.left[node])).otherwise(build(self.right[node]))

        return build(0)

    def leaf_value_expr(self, leaf: Column, values: dict[int, object]) -> Column:
        pairs = []
        for k, v in values.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.element_at(F.create_map(*pairs), leaf)


# --------------------------------------------------------------------------------------------
# Growth


def _goes_left(x: Column, threshold: float, missing_left: bool) -> Column:
    return F.coalesce(x <= F.lit(threshold), F.lit(missing_left))


def node_route(splits: dict[int, Split]) -> Route:
    """Heap ids (root 1, children 2h and 2h+1) of the nodes that rows reach, from their values."""

    def route(values: np.ndarray) -> np.ndarray:
        node = np.ones(len(values), np.int64)
        for h in sorted(splits):
            here = np.flatnonzero(node == h)
            x, split = values[here, splits[h].feature], splits[h]
            left = np.where(np.isnan(x), split.missing_left, x <= split.threshold)
            node[here] = np.where(left, 2 * h, 2 * h + 1)
        return node

    return route


def _depth(h: int) -> int:
    return h.bit_length() - 1


def _replay(known: dict[int, NodeStats], max_leaves: int, max_depth: int):
    """Best-first growth over known splits; returns (chosen heap ids in split order, unknown nodes met)."""
    number, frontier = {1: 0}, {1}
    chosen: list[int] = []
    unknown: set[int] = set()
    while len(chosen) < max_leaves - 1 and frontier:
        missing = {h for h in frontier if h not in known or not known[h].evaluated}
        if missing:
            unknown |= missing
            frontier -= missing
            continue
        splittable = [h for h in frontier if known[h].split is not None]
        if not splittable:
            break
        h = max(splittable, key=lambda h: (known[h].decrease(), -number[h]))
        frontier.discard(h)
        chosen.append(h)
        for child, (n, p) in _children(known, h):
            number[child] = 2 * len(chosen) - 1 + child % 2
            if (child not in known or not known[child].evaluated) and (_depth(child) >= max_depth or n < 2 or p == 0 or p == n):
                known[child] = NodeStats(n, p, _depth(child))
            frontier.add(child)
    # Children left unevaluated because the leaf budget ran out are leaves; their counts come
    # from their parent's split.
    for h in chosen:
        for child, (n, p) in _children(known, h):
            if child not in known and child not in unknown:
                known[child] = NodeStats(n, p, _depth(child), evaluated=False)
    return chosen, unknown


def _children(known: dict[int, NodeStats], h: int) -> list[tuple[int, tuple[int, int]]]:
    """Heap ids of a split node's children with their rows and positives."""
    node, left = known[h], known[h].split
    return [(2 * h, (left.rows, left.total)), (2 * h + 1, (node.n - left.rows, node.p - left.total))]


def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    max_leaves: int = 80,
    max_depth: int = 14,
    bins: int = BINS,
) -> TreeModel:
    """Fit a binary Gini tree on ``df`` (label 0/1) with at most ``max_leaves`` leaves and depth
    ``max_depth``, grown best-first. Features with a single value cannot split and are listed in
    ``excluded``. ``bins`` (at most 255) changes the speed, never the tree."""
    if max_leaves < 2:
        raise ValueError("max_leaves must be at least 2")
    edges = bin_edges(df, features, bins) if features else {}
    excluded = [f for f in features if f not in edges]
    checkpoint_root(df.sparkSession)
    if not edges:
        totals = df.agg(F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("p")).collect()[0]
        return TreeModel([], [-1], [-1], [None], [None], [totals["n"]], [totals["p"] or 0], [0], [None], excluded)
    table = binned_rows(df, label, edges).checkpoint(eager=True)
    sizes = [len(e) for e in edges.values()]

    known: dict[int, NodeStats] = {}
    chosen: list[int] = []
    unknown = {1}
    while unknown:
        route = node_route({h: known[h].split for h in chosen})
        for h, (n, p, split) in best_splits(table, sizes, unknown, route).items():
            possible = n >= 2 and 0 < p < n and _depth(h) < max_depth
            known[h] = NodeStats(n, p, _depth(h), split if possible else None)
        if 1 not in known:
            raise ValueError("cannot fit a tree on an empty table")
        chosen, unknown = _replay(known, max_leaves, max_depth)
    return _number_nodes(known, chosen, list(edges), excluded)


def _number_nodes(known: dict[int, NodeStats], chosen: list[int], features: list[str], excluded: list[str]) -> TreeModel:
    ids = {1: 0}
    for k, h in enumerate(chosen, start=1):
        ids[2 * h] = 2 * k - 1
        ids[2 * h + 1] = 2 * k
    size = 2 * len(chosen) + 1
    left, right = [-1] * size, [-1] * size
    feature: list[int | None] = [None] * size
    threshold: list[float | None] = [None] * size
    missing_left: list[bool | None] = [None] * size
    samples, positives, depth = [0] * size, [0] * size, [0] * size
    chosen_set = set(chosen)
    for h, i in ids.items():
        st = known[h]
        samples[i], positives[i], depth[i] = st.n, st.p, st.depth
        if h in chosen_set:
            left[i], right[i] = ids[2 * h], ids[2 * h + 1]
            feature[i], threshold[i], missing_left[i] = st.split[:3]
    return TreeModel(features, left, right, feature, threshold, samples, positives, depth, missing_left, excluded)


# --------------------------------------------------------------------------------------------
# Scoring


def score(df: DataFrame, tree: TreeModel, keep: Sequence[str | Column] = ()) -> DataFrame:
    """``leaf_node``, ``prob_0``, ``prob_1`` and ``predict`` (1 when ``prob_1 > 0.5``; a tie
    gives 0) for every row, beside the ``keep`` columns. One projection; the tree is a literal."""
    leaf = tree.leaf_expr()
    probs = {i: tree.prob_1(i) for i in tree.leaves()}
    with_leaf = df.select(*keep, leaf.alias("leaf_node"))
    kept = [c for c in with_leaf.columns if c != "leaf_node"]
    p1 = tree.leaf_value_expr(F.col("leaf_node"), probs)
    return with_leaf.select(
        *kept,
        "leaf_node",
        (F.lit(1.0) - p1).alias("prob_0"),
        p1.alias("prob_1"),
        F.when(p1.isNull(), F.lit(None).cast("int")).when(p1 > 0.5, 1).otherwise(0).alias("predict"),
    )


def decision_paths(df: DataFrame, tree: TreeModel, key: str) -> DataFrame:
    """One row per node a scored row visits, root first: ``key``, ``step`` (0 = root), ``node_id``."""
    paths = {leaf: [n for n, _ in tree.path(leaf)] + [leaf] for leaf in tree.leaves()}
    leaf = tree.leaf_expr()
    path_expr = tree.leaf_value_expr(leaf, {k: F.array(*[F.lit(x) for x in v]) for k, v in paths.items()})
    return df.select(key, F.posexplode(path_expr).alias("step", "node_id")).select(
        key, F.col("step").cast("int"), F.col("node_id").cast("int")
    )
