"""Streaming jobs across several delivery files and restarts; staged runs and their restart rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from segmint import spec
from segmint.plans.preprocess import training_features
from segmint.plans.runs import PREPROCESS_DATASETS, run_preprocessing
from segmint.sources.schemas import subscriber_base
from segmint.streaming.deliveries import STATE_ROWS, growth_counts_stream, package_revenue_stream, snapshot_stream


def deliveries(spark, rows):
    """Made-up subscriber deliveries: (key, extract day, package m6, main revenue, on-top revenue,
    segment, percent change); every other column is null."""
    schema = subscriber_base()
    given = spark.createDataFrame(
        [(k, dt.datetime(2026, 7, d), pkg, main, ontop, seg, pc) for k, d, pkg, main, ontop, seg, pc in rows],
        "analytic_id long, extract_ts timestamp_ntz, main_package_id_m6 long, total_main_rev_mth_m6 double, "
        "total_ontop_rev_mth_m6 double, mobile_segment string, percent_change double",
    )
    return given.select(
        *[
            F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_file(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_package_revenue_retracts_replaced_rows_and_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "in")
    first = [(1, 1, 10, 5.0, 1.0, "Gold", 25.0), (2, 1, 10, 2.0, None, "Gold", 5.0), (3, 1, 20, None, None, "Std", None)]
    later = [(1, 3, 20, 7.0, None, "Gold", 30.0), (2, 1, 30, 9.0, 9.0, "Gold", 5.0)]  # key 2: same time, ignored copy
    write_file(deliveries(spark, first), source, "day1")
    ck, out = os.path.join(work, "ck"), os.path.join(work, "out")
    package_revenue_stream(spark, source + "/*", ck, out)
    write_file(deliveries(spark, later), source, "day3")
    result = {r["main_package_id_m6"]: (r["subscribers"], r["revenue_m6"]) for r in package_revenue_stream(spark, source + "/*", ck, out).collect()}
    assert result == {10: (1, 2.0), 20: (2, 7.0)}


def test_package_revenue_keeps_many_subscribers_in_one_state_row(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source, ck, out = (os.path.join(work, name) for name in ("in", "ck", "out"))
    big = 2**53 + 1  # no double holds it
    write_file(deliveries(spark, [(k, 1, big, 1.0, 2.0, None, None) for k in range(6000)]), source, "day1")
    package_revenue_stream(spark, source + "/*", ck, out)
    write_file(deliveries(spark, [(k, 2, None, 5.0, None, None, None) for k in range(0, 6000, 2)]), source, "day2")
    result = {tuple(r) for r in package_revenue_stream(spark, source + "/*", ck, out).collect()}
    assert result == {(big, 3000, 9000.0), (None, 3000, 15000.0)}
    state_rows = [spark.read.format("statestore").option("operatorId", i).load(ck).count() for i in (0, 1)]
    assert 0 < max(state_rows) <= STATE_ROWS


def test_growth_counts_count_distinct_keys_per_segment(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "in")
    write_file(deliveries(spark, [(1, 1, 1, 0.0, 0.0, "Gold ", 25.0), (2, 1, 1, 0.0, 0.0, None, float("nan"))]), source, "a")
    write_file(deliveries(spark, [(1, 2, 1, 0.0, 0.0, "Gold", 10.0), (1, 3, 1, 0.0, 0.0, "GOLD", 20.0)]), source, "b")
    got = {r["segment"]: (r["subscribers"], r["growers"]) for r in growth_counts_stream(spark, source + "/*", os.path.join(work, "ck"), os.path.join(work, "o")).collect()}
    assert got == {"Gold": (1, 1), "GOLD": (1, 1), "NA": (1, 0)}


def test_snapshot_stream_keeps_latest_row(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "in")
    write_file(deliveries(spark, [(1, 1, 10, 1.0, 0.0, "a", 0.0), (2, 1, 11, 1.0, 0.0, "b", 0.0)]), source, "a")
    write_file(deliveries(spark, [(1, 4, 12, 1.0, 0.0, "a", 0.0)]), source, "b")
    snap = snapshot_stream(spark, source + "/*", os.path.join(work, "ck"), os.path.join(work, "o"))
    assert {r[spec.KEY]: r["main_package_id_m6"] for r in snap.collect()} == {1: 12, 2: 11}
    assert snap.columns == subscriber_base().fieldNames()


def test_preprocess_run_reports_counts_and_restarts(spark, tiny_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "root")
    report = {r["dataset"]: r["rows"] for r in run_preprocessing(spark, tiny_dir, root, "s1").collect()}
    assert list(report) == list(PREPROCESS_DATASETS)
    assert report["training_dataset"] == training_features(spark, tiny_dir).count()
    with pytest.raises(FileExistsError):
        run_preprocessing(spark, tiny_dir, root, "s1")
    again = {r["dataset"]: r["rows"] for r in run_preprocessing(spark, tiny_dir, root, "s1", resume=True).collect()}
    assert again == report
    # Resuming under other shuffle settings must not change the stored rows or what joins make of them.
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    resumed = {r["dataset"]: r["rows"] for r in run_preprocessing(spark, tiny_dir, root, "s1", resume=True).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    assert resumed == report
    assert os.path.isdir(os.path.join(root, "published", "consolidated_scoring_s1"))
    assert os.path.isdir(os.path.join(root, "training_part_s1")) and os.path.isdir(os.path.join(root, "validation_part_s1"))
