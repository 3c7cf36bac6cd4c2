"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from segmint.plans import reports
from tests.conftest import duck_views


def test_approx_quantiles_within_rank_error(spark, small_dir):
    got = {r["segment"]: r for r in reports.approx_arpu_quantiles(spark, small_dir).collect()}
    con = duck_views(small_dir)
    values = con.execute(
        f"""WITH {reports.LATEST_SQL}
        SELECT coalesce(nullif(regexp_replace(mobile_segment, '^\\s+|\\s+$', '', 'g'), ''), 'NA') AS segment,
               list(avg_arpu_before ORDER BY avg_arpu_before) FILTER (WHERE avg_arpu_before IS NOT NULL
                    AND NOT isnan(avg_arpu_before)) AS vs
        FROM latest GROUP BY 1"""
    ).fetchall()
    assert set(got) == {s for s, _ in values}
    for segment, vs in values:
        vs = vs or []
        row = got[segment]
        assert row["n"] == len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            if not vs:
                assert row[name] is None
                continue
            value = row[name]
            assert value in vs
            exact = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert min(abs(r - exact) for r in ranks) <= 0.01 * len(vs) + 1e-9


def test_approx_distinct_within_error(spark, odd_dir):
    got = {r["main_package_id_m6"]: r for r in reports.approx_distinct_by_package(spark, odd_dir).collect()}
    exact = duck_views(odd_dir).execute(
        """SELECT main_package_id_m6, count(DISTINCT analytic_id) AS d, count(*) AS n FROM subscriber_base
           WHERE main_package_id_m6 IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for pkg, d, n in exact:
        assert got[pkg]["rows"] == n
        est = got[pkg]["subscribers"]
        assert abs(est - d) <= (2 if d < 40 else 0.05 * d)
