"""Exact quantiles against brute force on awkward groups; delivery merge and late-row quarantine."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from segmint import spec
from segmint.plans.reports import _bracketed_quantiles, exact_segment_quantiles
from segmint.plans.runs import merge_deliveries
from segmint.sources.schemas import subscriber_base
from segmint.streaming.deliveries import quarantine_stream


def nearest_rank(values, q):
    vs = sorted(values)
    return vs[math.ceil(q * len(vs)) - 1] if vs else None


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(8)
    groups = {
        "one": [5.0],
        "two": [2.0, 1.0],
        "ties": [3.0] * 50 + [1.0] * 3 + [9.0],
        "skewed": [rnd.expovariate(0.01) for _ in range(5000)],
        "small ints": [float(rnd.randint(0, 4)) for _ in range(997)],
        "all null": [None, None],
        "with nan": [1.0, float("nan"), 2.0, 3.0],
    }
    rows = []
    key = 0
    for seg, vals in groups.items():
        for v in vals:
            key += 1
            rows.append((key, dt.datetime(2026, 7, 1), seg, v))
    base = spark.createDataFrame(
        rows, f"{spec.KEY} long, {spec.EXTRACT_TS} timestamp_ntz, mobile_segment string, avg_arpu_before double"
    )
    got = {r["segment"]: r for r in exact_segment_quantiles(base).collect()}
    for seg, vals in groups.items():
        clean = [v for v in vals if v is not None and not math.isnan(v)]
        assert got[seg]["n"] == len(clean)
        assert got[seg]["p50"] == nearest_rank(clean, 0.5), seg
        assert got[seg]["p90"] == nearest_rank(clean, 0.9), seg


def subscribers(spark, rows):
    """Made-up deliveries: (key, extract time, month-6 package); other columns null."""
    given = spark.createDataFrame(rows, f"{spec.KEY} long, {spec.EXTRACT_TS} timestamp_ntz, main_package_id_m6 long")
    return given.select(
        *[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in subscriber_base().fields]
    )


def test_merge_deliveries_newest_wins(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    stored = os.path.join(root, "v1")
    subscribers(spark, [(1, dt.datetime(2026, 7, 1), 10), (2, dt.datetime(2026, 7, 1), 20)]).write.parquet(stored)
    late = subscribers(spark, [(1, dt.datetime(2026, 7, 5), 11), (2, dt.datetime(2026, 6, 30), 99), (3, dt.datetime(2026, 7, 6), 30)])
    merged = merge_deliveries(spark, stored, late, os.path.join(root, "v2"))
    assert {r[spec.KEY]: r["main_package_id_m6"] for r in merged.collect()} == {1: 11, 2: 20, 3: 30}
    assert spark.read.parquet(stored).count() == 2


def test_quarantine_diverts_late_rows(spark):
    root = tempfile.mkdtemp(prefix="quarantine-")
    source = os.path.join(root, "in")
    subscribers(
        spark, [(1, dt.datetime(2026, 7, 1, 5), 1), (2, dt.datetime(2026, 7, 2, 6), 2), (3, dt.datetime(2026, 7, 2, 7), 3)]
    ).write.parquet(os.path.join(source, "day"))
    counts = quarantine_stream(
        spark, source + "/*", "2026-07-02 06:00:00", os.path.join(root, "ck"), os.path.join(root, "ok"), os.path.join(root, "late")
    )
    assert {r["destination"]: r["rows"] for r in counts.collect()} == {"accepted": 2, "quarantine": 1}
    late = spark.read.parquet(os.path.join(root, "late")).select(spec.KEY).collect()
    assert [r[spec.KEY] for r in late] == [3]


def test_whole_segment_fallback_is_exact(spark):
    rnd = random.Random(4)
    vals = [(f"s{i % 3}", float(rnd.randint(0, 50))) for i in range(600)]
    df = spark.createDataFrame(vals, "segment string, v double")
    picked, ok = _bracketed_quantiles(df, (0.5, 0.9), 10_000, None)
    assert ok
    got = {(r["segment"], r["qi"]): r["q"] for r in picked.collect()}
    for seg in ("s0", "s1", "s2"):
        vs = [v for s, v in vals if s == seg]
        assert got[(seg, 0)] == nearest_rank(vs, 0.5) and got[(seg, 1)] == nearest_rank(vs, 0.9)
