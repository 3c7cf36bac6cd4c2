"""The tree, its rules and the class balancing, against hand-worked answers and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators.sampling import balance_classes
from segmint.operators.sorted_tree import sorted_tree_leaves
from segmint.operators.splits import unpack
from segmint.operators.tree import fit_tree, score
from segmint.plans.mining import (
    compare_leaves,
    leaf_statistics_of,
    predicted_growth_of,
    validation_by_segment_of,
    root_split,
    rule_lift_of,
    rule_membership,
    rule_rows,
    segment_rules_of,
)


def gini(n, p):
    return 0.0 if n == 0 else 1.0 - (p / n) ** 2 - ((n - p) / n) ** 2


def test_two_group_tree_and_rule(spark):
    rows = [(i, 0.0, int(i < 55)) for i in range(100)] + [(100 + i, 1.0, int(i < 95)) for i in range(100)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, x double, label int")
    tree = fit_tree(df, ["x"], "label")
    assert tree.node_count == 3
    assert tree.threshold[0] == 0.5 and tree.features[tree.feature[0]] == "x"
    assert math.isclose(tree.impurity(0), 0.375)
    gain = tree.impurity(0) - 0.5 * tree.impurity(1) - 0.5 * tree.impurity(2)
    assert math.isclose(gain, 0.08)
    assert (tree.prob_1(1), tree.prob_1(2)) == (0.55, 0.95)
    scored = score(df, tree, keep=[spec.KEY, "label"])
    stats = {r["leaf_node"]: (r["mean_prob"], r["counts"], r["rank"]) for r in leaf_statistics_of(scored).collect()}
    assert stats == {2: (0.95, 100, 1), 1: (0.55, 100, 2)}
    rules = segment_rules_of(spark, tree, leaf_statistics_of(scored)).collect()
    assert [(r["leaf_node"], r["sql"]) for r in rules] == [(2, "x > 0.5000")]


def test_leaf_probability_on_threshold_is_kept(spark):
    # 3 positives in 5 rows: the mean of five copies of 0.6 must still pass the 0.60 cut.
    rows = [(i, 0.0, int(i < 3)) for i in range(5)] + [(10 + i, 1.0, 0) for i in range(5)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, x double, label int")
    tree = fit_tree(df, ["x"], "label")
    stats = leaf_statistics_of(score(df, tree, keep=[spec.KEY, "label"]))
    kept = segment_rules_of(spark, tree, stats).collect()
    assert [r["mean_prob"] for r in kept] == [0.6]


def brute_force_tree(X, y, max_leaves, max_depth):
    """Best-first CART written plainly: returns the leaves as sets of row indices. Missing values
    (None) are tried on both sides of each threshold and against all present values."""
    n_total = len(y)

    def best(idx):
        n, p = len(idx), sum(y[i] for i in idx)
        top = None
        for f in range(len(X[0])):
            vals = sorted({X[i][f] for i in idx} - {None})
            missing = {i for i in idx if X[i][f] is None}
            for t in [(a + b) / 2 for a, b in zip(vals, vals[1:])] + [math.inf]:
                below = {i for i in idx if X[i][f] is not None and X[i][f] <= t}
                for left in (below, below | missing):
                    nl, pl = len(left), sum(y[i] for i in left)
                    if nl in (0, n):
                        continue
                    g = gini(n, p) - nl / n * gini(nl, pl) - (n - nl) / n * gini(n - nl, p - pl)
                    if top is None or round(g, 12) > round(top[0], 12):
                        top = (g, left)
        return top

    frontier = {1: (list(range(n_total)), 0)}
    budget = max_leaves - 1
    info = {}
    while frontier and budget > 0:
        cands = []
        for h, (idx, depth) in frontier.items():
            if h not in info:
                p = sum(y[i] for i in idx)
                ok = depth < max_depth and len(idx) >= 2 and 0 < p < len(idx)
                info[h] = best(idx) if ok else None
            if info[h] is not None:
                cands.append((round(len(idx) / n_total * info[h][0], 12), -h, h))
        if not cands:
            break
        _, _, h = max(cands)
        idx, depth = frontier.pop(h)
        left = info[h][1]
        frontier[2 * h] = ([i for i in idx if i in left], depth + 1)
        frontier[2 * h + 1] = ([i for i in idx if i not in left], depth + 1)
        budget -= 1
    return [set(idx) for idx, _ in frontier.values()]


def leaves_of(df, tree):
    got: dict[int, set] = {}
    for r in score(df, tree, keep=[spec.KEY]).collect():
        got.setdefault(r["leaf_node"], set()).add(r[spec.KEY])
    return sorted(map(sorted, got.values()))


@pytest.mark.parametrize("seed,max_leaves,max_depth,bins", [(1, 6, 14, 256), (2, 12, 3, 4), (3, 20, 14, 3)])
def test_tree_equals_brute_force_best_first(spark, seed, max_leaves, max_depth, bins):
    rnd = random.Random(seed)

    def maybe(x):
        return None if rnd.random() < 0.15 else x

    X = [[rnd.random(), maybe(float(rnd.randint(0, 4))), maybe(rnd.gauss(0, 1))] for _ in range(160)]
    y = [int(x[0] + 0.3 * (x[1] or 0) + rnd.random() > 1.2) for x in X]
    rows = [(i, *x, label) for i, (x, label) in enumerate(zip(X, y))]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, a double, b double, c double, label int").repartition(3)
    tree = fit_tree(df, ["a", "b", "c"], "label", max_leaves=max_leaves, max_depth=max_depth, bins=bins)
    assert len(tree.leaves()) <= max_leaves and max(tree.depth) <= max_depth
    assert leaves_of(df, tree) == sorted(map(sorted, brute_force_tree(X, y, max_leaves, max_depth)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tree_from_sorted_values_agrees(spark, seed):
    # Few values, so that many splits tie exactly.
    rnd = random.Random(seed)
    value = lambda k: rnd.choice([None, float("nan"), *map(float, range(k))]) if k < 9 else rnd.random()
    rows = [(i, value(3), value(4), value(4), value(9), rnd.randint(0, 1)) for i in range(250)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, a double, b double, c double, d double, label int").repartition(3)
    names = ["a", "b", "c", "d"]
    tree, check = fit_tree(df, names, max_leaves=30, max_depth=6), sorted_tree_leaves(df, names, max_leaves=30, max_depth=6)
    leaves = compare_leaves(df, tree.leaf_expr(), check).collect()
    assert len(leaves) == len(tree.leaves()) > 9 and all(r["agree"] for r in leaves)
    assert tree.first_leaves(12) == fit_tree(df, names, max_leaves=12, max_depth=6)
    smaller = tree.first_leaves(12)
    pairs = df.select(tree.leaf_expr().alias("leaf"), smaller.leaf_expr().alias("earlier")).distinct().collect()
    assert all(tree.ancestor(r["leaf"], smaller.node_count) == r["earlier"] for r in pairs)


def test_root_threshold_is_exact_among_thousands_of_values(spark):
    df = spark.range(20_000).selectExpr(f"id AS {spec.KEY}", "id * 0.37D AS x", "CAST(id > 12344 AS INT) AS label")
    tree = fit_tree(df, ["x"], "label")
    assert tree.node_count == 3 and tree.samples == [20_000, 12_345, 7_655]


def test_sparse_and_missing_features_split(spark):
    # x is zero but for 7 of 2,000 rows; gap is missing exactly where y is 1 and constant elsewhere.
    df = spark.range(2_000).selectExpr(f"id AS {spec.KEY}", "IF(id < 7, id + 1D, 0D) AS x", "CAST(id < 7 AS INT) AS label",
                                       "IF(id < 7, NULL, 5D) AS gap")
    tree = fit_tree(df, ["x"], "label")
    assert tree.threshold[0] == 0.5 and tree.samples == [2_000, 1_993, 7]
    tree = fit_tree(df, ["gap"], "label")
    assert tree.threshold[0] == math.inf and tree.samples == [2_000, 1_993, 7]
    assert [sql for _, sql, _ in rule_rows(tree)] == ["gap IS NOT NULL", "gap IS NULL"]


def test_each_rule_selects_exactly_its_leaf(spark):
    rnd = random.Random(5)
    odd = [None, float("nan")]
    rows = [(i, rnd.choice([rnd.random(), rnd.random(), *odd]), float(rnd.randint(0, 3)), int(rnd.random() < 0.4)) for i in range(300)]
    schema = f"{spec.KEY} long, a double, b double, label int"
    tree = fit_tree(spark.createDataFrame(rows, schema), ["a", "b"], "label", max_leaves=8)
    # Missing where training saw none: they still reach one leaf.
    df = spark.createDataFrame(rows + [(300 + i, 0.5, b, 0) for i, b in enumerate(odd)], schema)
    leaf_of = {r[spec.KEY]: r["leaf_node"] for r in score(df, tree, keep=[spec.KEY]).collect()}
    assert None not in leaf_of.values()
    rules = [{"rank": i, "leaf_node": leaf, "predicate": pred, "mean_prob": 0.0} for i, (leaf, _, pred) in enumerate(rule_rows(tree), 1)]
    selected = {r[spec.KEY]: r["leaf_node"] for r in rule_membership(df, rules).collect()}
    assert selected == leaf_of


def test_root_split_equals_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, float(rnd.randint(0, 9)), rnd.random(), None if i % 7 == 0 else 1.0, int(rnd.random() < 0.5)) for i in range(200)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, a double, b double, with_null double, label int")
    got = root_split(df).collect()[0]
    X = [(r[1], r[2]) for r in rows]
    y = [r[4] for r in rows]
    n, p = len(y), sum(y)
    top = None
    for f, name in enumerate(["a", "b"]):
        vals = sorted({x[f] for x in X})
        for lo, hi in zip(vals, vals[1:]):
            t = (lo + hi) / 2
            left = [i for i in range(n) if X[i][f] <= t]
            nl, pl = len(left), sum(y[i] for i in left)
            g = gini(n, p) - nl / n * gini(nl, pl) - (n - nl) / n * gini(n - nl, p - pl)
            if top is None or round(g, 12) > round(top[0], 12):
                top = (g, name, t, nl, pl)
    assert (got["feature"], got["threshold"], got["left_rows"], got["left_positives"]) == top[1:]
    assert math.isclose(got["gain"], top[0])
    assert got["right_rows"] == n - top[3] and got["right_positives"] == p - top[4]


def _labels(spark, negatives, positives):
    rows = [(i, 0, float(i % 3)) for i in range(negatives)] + [(1000 + i, 1, 9.0) for i in range(positives)]
    return spark.createDataFrame(rows, f"{spec.KEY} long, label int, x double")


def test_balance_keeps_positives_and_draws_as_many_negatives(spark):
    out = balance_classes(_labels(spark, 8, 2)).collect()
    assert sorted(r["label"] for r in out) == [0, 0, 1, 1]
    assert sorted(r["draw"] for r in out if r["label"] == 0) == [1, 2]
    assert all(r["draw"] is None for r in out if r["label"] == 1)
    many = balance_classes(_labels(spark, 2, 8)).collect()
    negatives = [r[spec.KEY] for r in many if r["label"] == 0]
    assert len(negatives) == 8 and len(set(negatives)) <= 2


def test_balance_does_not_depend_on_partitioning(spark):
    df = _labels(spark, 500, 120)
    a = sorted((r["draw"], r[spec.KEY]) for r in balance_classes(df).where(F.col("label") == 0).collect())
    b = sorted(
        (r["draw"], r[spec.KEY])
        for r in balance_classes(df.repartition(9).orderBy(F.rand(3))).where(F.col("label") == 0).collect()
    )
    assert a == b and len(a) == 120


def test_balance_draws_across_buckets(spark):
    out = balance_classes(_labels(spark, 900, 700), bucket_rows=50).where("label = 0").collect()
    assert sorted(r["draw"] for r in out) == list(range(1, 701))
    assert 400 < len({r[spec.KEY] for r in out}) < 560  # 900 * (1 - exp(-7/9)) = 487 expected


def test_balance_rejects_an_empty_class(spark):
    with pytest.raises(ValueError):
        balance_classes(_labels(spark, 5, 0))


def test_rule_lift_counts_selected_rows(spark):
    rows = [(i, float(i % 4), int(i % 4 == 3 or i % 5 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, x double, label int")
    rules = [
        {"rank": 1, "leaf_node": 2, "predicate": "`x` > CAST('2.5' AS DOUBLE)", "mean_prob": 1.0},
        {"rank": 2, "leaf_node": 5, "predicate": "`x` <= CAST('0.5' AS DOUBLE)", "mean_prob": 0.7},
    ]
    got = {r["rank"]: r for r in rule_lift_of(df, rules).collect()}
    overall = sum(r[2] for r in rows) / len(rows)
    for rank, test in ((1, lambda x: x > 2.5), (2, lambda x: x <= 0.5)):
        sel = [r for r in rows if test(r[1])]
        pos = sum(r[2] for r in sel)
        assert (got[rank]["rows"], got[rank]["positives"]) == (len(sel), pos)
        assert math.isclose(got[rank]["lift"], (pos / len(sel)) / overall)


def test_per_segment_summaries(spark):
    rows = [
        ("A", 1, 1, 0.8), ("A", 0, 1, 0.8), ("A", 0, 0, 0.2), ("A", 1, None, None),
        ("B", 1, 0, 0.4), ("B", 0, 0, 0.4),
    ]
    scored = spark.createDataFrame(rows, "segment string, label int, predict int, prob_1 double")
    v = {r["segment"]: r for r in validation_by_segment_of(scored).collect()}
    assert (v["A"]["rows"], v["A"]["growers"], v["A"]["predicted_growers"], v["A"]["correct"]) == (4, 2, 2, 2)
    assert math.isclose(v["A"]["accuracy"], 2 / 3) and math.isclose(v["A"]["growth_rate"], 0.5)
    assert math.isclose(v["A"]["predicted_rate"], 2 / 3)
    assert (v["B"]["correct"], v["B"]["accuracy"], v["B"]["predicted_rate"]) == (1, 0.5, 0.0)
    p = {r["segment"]: r for r in predicted_growth_of(scored).collect()}
    assert (p["A"]["rows"], p["A"]["predicted_growers"], p["A"]["unscored"]) == (4, 2, 1)
    assert math.isclose(p["A"]["mean_prob"], 0.6) and math.isclose(p["B"]["mean_prob"], 0.4)


def test_binned_rows_are_read_where_they_lie():
    bins, values = np.array([[0, 1], [2, 3], [4, 5]], np.uint8), np.array([[0.5, 1.5], [2.5, np.nan], [4.5, 5.5]])
    packed = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (bins, values)]
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1, 1]), *packed], names=["label", "bins", "vals"])
    for part in (batch, batch.slice(1), batch.slice(1, 1), batch.slice(0, 0)):
        begin = 0 if part.num_rows in (3, 0) else 1
        rows = slice(begin, begin + part.num_rows)
        _, b, v = unpack(part, 2)
        np.testing.assert_array_equal(b, bins[rows])
        np.testing.assert_array_equal(v, values[rows])
        assert not part.num_rows or np.shares_memory(v, np.frombuffer(packed[1].buffers()[2], np.uint8))
