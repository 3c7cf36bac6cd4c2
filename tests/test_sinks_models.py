"""Sinks keep every value and refuse to overwrite by accident; a stored tree scores like the fitted one."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest

from segmint import spec
from segmint.operators.tree import decision_paths, fit_tree, score
from segmint.plans.mining import load_model, save_model
from segmint.plans.runs import delimited_export
from segmint.sources.delimited import publish, read_delimited, write_delimited, write_report, write_single_file


def sample(spark):
    # Made-up rows with awkward text: separators, quotes, non-ASCII, empty text and nulls.
    rows = [
        (1, "a|b", 1.5, dt.datetime(2026, 7, 1, 3, 4, 5)),
        (2, 'say "hi"', None, None),
        (3, "กรุงเทพ", -0.25, dt.datetime(2026, 7, 2)),
        (4, None, 0.0, dt.datetime(2026, 7, 3)),
    ]
    return spark.createDataFrame(rows, "k long, s string, x double, ts timestamp_ntz")


def test_delimited_round_trip_and_no_silent_overwrite(spark):
    df = sample(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    write_delimited(df, path)
    back = read_delimited(spark, path, "|", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_delimited(df, path)
    write_delimited(df.limit(1), path, overwrite=True)
    assert read_delimited(spark, path, "|", schema=df.schema).count() == 1


def test_export_returns_the_part_files(spark, tiny_dir):
    files = delimited_export(spark, tiny_dir).inputFiles()
    assert files and all("/present_master/" in f for f in files)


def test_single_file_and_publish(spark):
    df = sample(spark).repartition(3)
    root = tempfile.mkdtemp(prefix="sink-")
    single = os.path.join(root, "single")
    write_single_file(df, single)
    assert len(glob.glob(os.path.join(single, "part-*"))) == 1
    assert sorted(read_delimited(spark, single, "|", schema=df.schema).collect()) == sorted(df.collect())
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    publish(df, [a, b])
    assert sorted(spark.read.parquet(a).collect()) == sorted(spark.read.parquet(b).collect()) == sorted(df.collect())


def test_report_is_one_ordered_file(spark, tmp_path):
    df = spark.createDataFrame([(3, "c,d"), (1, None), (2, 'a "b"')], "rank int, sql string").repartition(3)
    path = str(tmp_path / "report")
    write_report(df, path, ["rank"])
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part) as f:
        assert [line.split(",")[0] for line in f] == ["rank", "1", "2", "3"]
    assert read_delimited(spark, path, ",", schema=df.schema).orderBy("rank").collect() == df.orderBy("rank").collect()
    with pytest.raises(Exception):
        write_report(df, path)


def test_stored_tree_scores_like_fitted_and_paths_end_in_leaves(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.random(), float(rnd.randint(0, 5)), int(rnd.random() < 0.35)) for i in range(400)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, a double, b double, label int")
    tree = fit_tree(df, ["a", "b"], "label", max_leaves=10)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "tree")
    save_model(tree, spark, path)
    loaded = load_model(spark, path)
    before = sorted(score(df, tree, keep=[spec.KEY]).collect())
    after = sorted(score(df, loaded, keep=[spec.KEY]).collect())
    assert before == after
    leaf_of = {r[spec.KEY]: r["leaf_node"] for r in before}
    steps: dict[int, list] = {}
    for r in decision_paths(df, tree, spec.KEY).collect():
        steps.setdefault(r[spec.KEY], []).append((r["step"], r["node_id"]))
    for key, path_steps in steps.items():
        nodes = [n for _, n in sorted(path_steps)]
        assert nodes[0] == 0 and nodes[-1] == leaf_of[key]
        for parent, child in zip(nodes, nodes[1:]):
            assert child in (tree.left[parent], tree.right[parent])
