"""Jobs on the fitted tree and on the scoring tables, recounted from the rows that they describe."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators.encode import category_vocabulary, collect_vocabulary
from segmint.plans import mining, preprocess


@pytest.fixture(scope="module")
def rules(spark, tiny_dir):
    return mining.mine_segments(spark, tiny_dir).collect()


def test_rules_describe_the_balanced_rows(spark, tiny_dir, rules):
    balanced = mining.Mining.for_folder(spark, tiny_dir).result().balanced
    assert rules and [r["rank"] for r in rules] == sorted(r["rank"] for r in rules)
    for r in rules:
        rows = [(row[spec.KEY], row["label"]) for row in balanced.where(r["predicate"]).select(spec.KEY, "label").collect()]
        assert r["counts"] == len(rows) and r["example_id"] == min(key for key, _ in rows)
        assert r["mean_prob"] == pytest.approx(sum(label for _, label in rows) / len(rows), abs=1e-8)
        assert r["mean_prob"] >= spec.MIN_RULE_PROBABILITY


def test_members_are_the_rows_that_a_rule_selects(spark, tiny_dir, rules):
    scoring = mining.Mining.for_folder(spark, tiny_dir).scoring()
    members = Counter((r["rank"], r[spec.KEY]) for r in mining.segment_membership(spark, tiny_dir).collect())
    expected = Counter((r["rank"], row[0]) for r in rules for row in scoring.where(r["predicate"]).select(spec.KEY).collect())
    assert members == expected
    # A rule's leaf is the leaf that the tree gives to the same rows.
    leaves = Counter(r["leaf_node"] for r in mining.score_with_tree(spark, tiny_dir).collect())
    assert all(leaves[r["leaf_node"]] == sum(n for (rank, _), n in members.items() if rank == r["rank"]) for r in rules)


def test_validation_metrics_recounted(spark, tiny_dir):
    _, validation = mining.Mining.for_folder(spark, tiny_dir).parts()
    nodes = {r["node_id"]: r["validation_rows"] for r in mining.model_store(spark, tiny_dir).collect()}
    metrics = {r["label"]: r for r in mining.validation_metrics(spark, tiny_dir).collect()}
    sizes = Counter(r["label"] for r in validation.select("label").collect())
    assert {label: r["rows"] for label, r in metrics.items()} == sizes
    assert sum(n for n in nodes.values() if n) == sum(sizes.values())
    correct = metrics[1]["predicted_positive"] + metrics[0]["rows"] - metrics[0]["predicted_positive"]
    assert metrics[0]["correct"] + metrics[1]["correct"] == correct
    assert metrics[0]["accuracy"] == pytest.approx(correct / sum(sizes.values()))


def test_scoring_rows_have_one_indicator_of_each_category(spark, odd_dir):
    features = preprocess.scoring_features(spark, odd_dir)
    names = collect_vocabulary(category_vocabulary(features, spec.ENCODED_COLUMNS))
    dataset = preprocess.scoring_dataset(spark, odd_dir)
    counted = dataset.agg(*[F.sum(name).alias(name) for pairs in names.values() for _, name in pairs]).first()
    rows = features.select(*spec.ENCODED_COLUMNS).collect()
    for column, pairs in names.items():
        held = Counter(r[column] for r in rows)
        assert {value: counted[name] for value, name in pairs} == held, column


def test_consolidated_rows_keep_the_grain_of_the_join(spark, odd_dir):
    stages = preprocess.Stages.for_folder(spark, odd_dir)
    master = Counter(r[0] for r in stages.present_master().select(spec.KEY).collect())
    features = Counter(r[0] for r in stages.scoring_features().select(spec.KEY).collect())
    out = Counter(r[0] for r in preprocess.consolidated_scoring(spark, odd_dir).select(spec.KEY).collect())
    assert out == {key: n * (features[key] if key is not None and features[key] else 1) for key, n in master.items()}
