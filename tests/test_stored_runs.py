"""Jobs on a stored run: scoring with its tree, the second label's datasets, and boosted trees."""

from __future__ import annotations

import math
import os
import random

import pandas as pd
import pytest

from segmint import spec
from segmint.plans import runs
from segmint.plans.reports import latest_subscriber_snapshot
from tests.conftest import duck_views


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    return runs.stored_run(spark, odd_dir)


def _files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_low_growth_datasets_are_added_to_a_run(spark, odd_dir, run):
    before = _files(run[0])
    got = {r["label"]: r for r in runs.run_low_growth(spark, *run).collect()}
    expected = dict(duck_views(odd_dir).execute(runs.LOW_GROWTH_ROWS_SQL).fetchall())
    assert {label: r["rows"] for label, r in got.items()} == expected
    assert all(r["train_rows"] + r["validation_rows"] == r["rows"] == r["fitted_rows"] for r in got.values())
    assert {path: time for path, time in _files(run[0]).items() if path in before} == before
    load = runs.Run(spark, *run).load
    fitted = load("low_growth_fitted")
    # Every encoded row stands beside the master row that it was made from.
    assert fitted.where("label != int(coalesce(NOT isnan(_master.percent_change) AND _master.percent_change <= 15, false))").count() == 0
    keys = [load(f"low_growth_{part}").select(spec.KEY).distinct() for part in ("training_part", "validation_part")]
    assert keys[0].join(keys[1], spec.KEY).count() == 0
    with pytest.raises(FileExistsError):
        runs.run_low_growth(spark, *run)


def test_current_subscribers_are_scored_with_the_stored_tree(spark, odd_dir, run):
    with pytest.raises(FileNotFoundError):
        runs.run_scoring(spark, run[0], "never")
    scores = runs.generate_run(spark, odd_dir).collect()
    latest = {r[spec.KEY]: r["avg_arpu_after"] for r in latest_subscriber_snapshot(spark, odd_dir).collect()}
    same = lambda a, b: a == b or a is not None and b is not None and math.isnan(a) and math.isnan(b)
    assert len(scores) == len(latest) and all(same(r["avg_arpu_after"], latest[r[spec.KEY]]) for r in scores)
    assert all(r["targeted"] == (round(r["prob_1"], 9) >= 0.60) == (r["sql"] is not None) for r in scores)
    leaves = {r["leaf_node"] for r in scores}
    assert None not in leaves and len({(r["leaf_node"], r["prob_1"], r["sql"]) for r in scores}) == len(leaves)
    targets = runs.Run(spark, *runs.stored_run(spark, odd_dir)).load("targets")
    assert targets.count() == sum(r["targeted"] for r in scores)


def test_tree_size_is_chosen_on_the_training_part(spark, odd_dir, run):
    got = {r["max_leaves"]: r for r in runs.tune_run(spark, odd_dir).collect()}
    load = runs.Run(spark, *run).load
    expected = {r["label"]: r["count"] for r in load("training_part").groupBy("label").count().collect()}
    assert list(got) == list(runs.LEAF_CHOICES)
    assert all((r["rows"], r["positives"]) == (sum(expected.values()), expected[1]) for r in got.values())
    best = max(r["balanced_accuracy"] for r in got.values())
    chosen = min(size for size, r in got.items() if r["balanced_accuracy"] == best)
    assert [size for size, r in got.items() if r["chosen"]] == [chosen]
    assert 2 <= load("tuned_model").where("is_leaf").count() <= chosen


def test_segment_profiles_count_members(spark, odd_dir, run):
    got = runs.segment_profiles(spark, odd_dir).toPandas()
    targets = runs.Run(spark, *run).load("targets").toPandas()
    sizes = targets.groupby("leaf_node").size().to_dict()
    assert got.groupby(["attribute", "leaf_node"]).members.sum().unstack(0).eq(pd.Series(sizes), axis=0).all(axis=None)
    assert (got.members <= got.subscribers).all() and not got.duplicated(["leaf_node", "attribute", "value"]).any()
    latest = latest_subscriber_snapshot(spark, odd_dir).toPandas().set_index(spec.KEY)
    genders = latest.ma_gender.str.strip().replace("", None).fillna("NA")
    rows = got[got.attribute == "ma_gender"]
    members = genders[targets[spec.KEY]].groupby(targets.leaf_node.to_numpy()).value_counts().to_dict()
    assert {(r.leaf_node, r.value): r.members for r in rows.itertuples()} == members
    share = lambda r: r.members / sizes[r.leaf_node] / (genders.eq(r.value).sum() / len(genders))
    assert all(math.isclose(r.lift, share(r)) for r in rows.itertuples())


def test_training_counts_its_large_outputs_without_guessing_types(spark, tmp_path, monkeypatch):
    rows = [(i, int(i % 3 == 0), float(i % 3), float(i % 7)) for i in range(90)]
    part = spark.createDataFrame(rows, f"{spec.KEY} long, label int, x double, y double")
    part.write.parquet(str(tmp_path / "training_part_1"))
    guessed, read = [], runs.read_delimited

    def reading(spark, path, sep="|", schema=None, **options):
        if schema is None:
            guessed.append(os.path.basename(path))
        return read(spark, path, sep, schema, **options)

    monkeypatch.setattr(runs, "read_delimited", reading)
    counts = {r["output"]: r["rows"] for r in runs.run_training(spark, str(tmp_path), "1").collect()}
    assert (counts["balanced"], counts["fitted_prob"], counts["node_table"]) == (60, 30, 3)
    assert set(guessed) == {"leaf_statistics_1", "node_table_1", "segment_rules_1"}
