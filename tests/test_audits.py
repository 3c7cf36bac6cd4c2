"""Corrections of later deliveries against a plain comparison of versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from segmint import spec
from segmint.plans import audits


def _same(a, b) -> bool:
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)


def _plain(rows) -> dict[tuple, tuple]:
    versions = defaultdict(dict)
    for r in rows:
        versions[r[spec.KEY]][r[spec.EXTRACT_TS]] = r.asDict()
    out = {}
    for key, by_time in versions.items():
        times = sorted(by_time)
        for a, b in zip(times, times[1:]):
            for c, new in by_time[b].items():
                if c not in (spec.KEY, spec.EXTRACT_TS) and not _same(by_time[a][c], new):
                    out[key, b, c] = by_time[a][c], new
    return out


def _equals(text, value) -> bool:
    if value is None or text is None:
        return value is text
    return text == value if isinstance(value, str) else _same(type(value)(text), value)


def _check(df) -> int:
    expected = _plain(df.collect())
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in audits.corrections(df).collect()}
    assert got.keys() == expected.keys()
    assert all(_equals(t, v) for k in got for t, v in zip(got[k], expected[k], strict=True))
    return len(got)


def test_corrections_equal_a_plain_comparison(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert _check(spark.read.parquet(f"{folder}/subscriber_base.parquet")) > 0


def test_corrections_of_odd_values_and_many_versions(spark):
    day = lambda i: dt.datetime(2026, 7, 1) + dt.timedelta(minutes=i)
    # Made-up versions: gaps, NaN, both zeros, white space, and one key with very many versions.
    values = [None, math.nan, math.nan, 0.0, -0.0, 1.5, None, None]
    rows = [(1, day(i), v, "a " if i % 3 else "a") for i, v in enumerate(values)] * 2 + [(2, day(0), 1.0, None)]
    rows += [(3, day(i), float(i // 2), "é") for i in range(3000)]
    df = spark.createDataFrame(rows, f"{spec.KEY} long, {spec.EXTRACT_TS} timestamp_ntz, x double, t string").repartition(5)
    assert _check(df) > 1499
    assert audits.corrections(df.limit(0)).count() == 0
