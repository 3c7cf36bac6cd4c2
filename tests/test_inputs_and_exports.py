"""Changed inputs, lossless exports, and jobs that write what they promise."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators.cumulative import ordered_prefix_sums
from segmint.operators.fill import column_means, replace_token
from segmint.plans import preprocess, quality, runs
from segmint.sources.delimited import read_delimited, write_delimited


def test_prefix_sums_hold_over_many_partitions(spark):
    df = spark.range(200_000).select(F.lit("g").alias("g"), F.xxhash64("id").alias("v"), (F.col("id") % 7).alias("n"))
    got = ordered_prefix_sums(df, "g", "v", ["n"], 16).orderBy("v").toPandas()
    assert (got["n_upto"] == np.cumsum(got["n"])).all()


def test_text_that_only_looks_like_a_number_is_ignored(spark):
    df = spark.createDataFrame([("1",), (" 3 ",), ("NaN",), ("30d",), ("Infinity",), ("NA",), ("+1e1",)], "x string")
    assert tuple(column_means(df, ["x"]).first()) == (14 / 3, 3)
    assert [r.x for r in replace_token(df, {"x": 0.0}).collect()] == [1, 3, None, None, None, 0, 10]


def test_export_comes_back_as_it_was(spark, tmp_path):
    at = dt.datetime(2026, 7, 1, 1, 2, 3, 456789)
    rows = [(1, " outer ", at), (2, "", at), (3, None, None), (4, 'a|"b"\\', at), (5, "two\nlines", at)]
    df = spark.createDataFrame(rows, "k int, t string, at timestamp_ntz")
    write_delimited(df, str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"), schema=df.schema, line_breaks=True)
    assert sorted(map(tuple, back.collect())) == rows


def test_master_with_line_breaks_is_exported_whole(spark, tmp_path):
    # Made-up rows: a line break, a separator and quotes inside one text.
    master = spark.createDataFrame([(1, 'two\nlines | "x"'), (2, None), (3, "")], f"{spec.KEY} long, name string")
    for form in runs.export_master(master, str(tmp_path / "out")):
        assert sorted(map(tuple, form.collect())) == sorted(map(tuple, master.collect()))


def test_new_deliveries_change_the_next_result(spark, tiny_dir, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in os.listdir(tiny_dir):  # contents only: the tables may be read-only
        shutil.copyfile(os.path.join(tiny_dir, name), os.path.join(folder, name))
    before = preprocess.training_features(spark, folder).count()
    path = os.path.join(folder, "subscriber_base.parquet")
    twice = str(tmp_path / "twice")
    base = spark.read.parquet(path)
    base.union(base).write.parquet(twice)
    shutil.move(path, str(tmp_path / "old"))
    shutil.move(twice, path)
    assert preprocess.training_features(spark, folder).count() == 2 * before


def test_master_rows_stay_beside_their_features(spark, odd_dir):
    rows = preprocess.fitted_table(spark, odd_dir)
    split = preprocess.training_split(spark, odd_dir)
    assert rows.count() == split.where("split = 'train'").count()
    assert {"mobile_segment", "main_package_m3", "label", spec.KEY} <= set(rows.columns)
    assert preprocess.low_growth_dataset(spark, odd_dir).count() == preprocess.training_features(spark, odd_dir).count()


def test_null_rates_of_an_empty_table(spark):
    assert quality.column_nulls("t", spark.createDataFrame([], "a int")).first().null_fraction is None
