"""The pipeline on the real tables: the run's row counts equal the same-named jobs, and the exact
root split equals a brute-force search over the training features."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np

from segmint import spec
from segmint.plans import mining, preprocess
from segmint.plans.runs import run_preprocessing


def test_run_counts_equal_jobs(spark, tiny_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "root")
    report = {r["dataset"]: r["rows"] for r in run_preprocessing(spark, tiny_dir, root, "t").collect()}
    for name in report:
        job = getattr(preprocess, name)
        assert report[name] == job(spark, tiny_dir).count(), name


def test_best_root_split_brute_force(spark, tiny_dir):
    feats = preprocess.training_features(spark, tiny_dir)
    pdf = feats.toPandas()
    numeric = [
        f.name
        for f in feats.schema.fields
        if f.dataType.typeName() in ("integer", "long", "double", "float", "short")
        and f.name not in spec.MODEL_EXCLUDED
    ]
    y = pdf["label"].to_numpy()
    n, p = len(y), int(y.sum())

    def gini(k, q):
        return 0.0 if k == 0 else 1.0 - (q / k) ** 2 - ((k - q) / k) ** 2

    best = None
    for name in numeric:
        x = pdf[name].to_numpy(dtype=float)
        if np.isnan(x).any():
            continue
        vals = np.unique(x)
        for lo, hi in zip(vals[:-1], vals[1:]):
            t = (lo + hi) / 2
            left = x <= t
            nl, pl = int(left.sum()), int(y[left].sum())
            g = gini(n, p) - nl / n * gini(nl, pl) - (n - nl) / n * gini(n - nl, p - pl)
            if best is None or round(g, 12) > round(best[0], 12):
                best = (g, name, t, nl, pl)
    got = mining.best_root_split(spark, tiny_dir).collect()[0]
    assert (got["feature"], got["left_rows"], got["left_positives"]) == (best[1], best[3], best[4])
    assert math.isclose(got["threshold"], best[2]) and math.isclose(got["gain"], best[0])
