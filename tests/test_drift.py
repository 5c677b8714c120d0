import math

import numpy as np
import pytest

from churnwise.operators.drift import population_stability, profile


def _brute_psi(ref, cur, bins=10, floor=1e-4):
    s = np.sort(ref)
    edges = [s[math.ceil(i / bins * len(s)) - 1] for i in range(1, bins)]
    rb = np.array([sum(e < x for e in edges) for x in ref])
    cb = np.array([sum(e < x for e in edges) for x in cur])
    psi = 0.0
    for b in set(rb) | set(cb):
        p = max((rb == b).mean(), floor)
        q = max((cb == b).mean(), floor)
        psi += (q - p) * math.log(q / p)
    return psi


def test_psi_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    # Made-up feature vectors: the first feature keeps its distribution, the second shifts.
    ref = np.column_stack([rng.normal(0, 1, 800), rng.normal(0, 1, 800)])
    cur = np.column_stack([rng.normal(0, 1, 600), rng.normal(1, 1, 600)])
    ref_df = spark.createDataFrame([(r.tolist(),) for r in ref], "features array<double>")
    cur_df = spark.createDataFrame([(r.tolist(),) for r in cur], "features array<double>")
    rows = {r["feature"]: r for r in population_stability(profile(ref_df), cur_df, ["steady", "shifted"]).collect()}
    for j, name in enumerate(["steady", "shifted"]):
        assert rows[name]["psi"] == pytest.approx(_brute_psi(ref[:, j], cur[:, j]), abs=1e-9)
        assert rows[name]["reference_mean"] == pytest.approx(ref[:, j].mean())
    assert rows["steady"]["drift"] == "stable" and rows["shifted"]["drift"] == "significant"


def test_identical_populations_do_not_drift(spark):
    df = spark.createDataFrame([([float(i % 17), 1.0],) for i in range(300)], "features array<double>")
    rows = population_stability(profile(df), df, ["a", "constant"]).collect()
    assert all(r["psi"] == pytest.approx(0.0, abs=1e-12) and r["drift"] == "stable" for r in rows)
