"""Chi-square drift of the categorical features against an independent
pandas computation whose tail probability uses the standard series and
continued fraction of the regularised incomplete gamma function."""

import math
import os

import pandas as pd
import pytest

from tidewatch.plans import drift

CATEGORICAL = ["merchant_category", "device_type", "region"]


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def expected(root: str) -> dict:
    t = pd.read_parquet(os.path.join(root, "txn_records.parquet"))
    ref = t["event_time"] < pd.Timestamp("2026-03-30", tz="UTC")
    out = {}
    for col in CATEGORICAL:
        r = t.loc[ref, col].dropna().value_counts()
        c = t.loc[~ref, col].dropna().value_counts()
        values = sorted(set(r.index) | set(c.index))
        obs = [[float(r.get(v, 0)) for v in values], [float(c.get(v, 0)) for v in values]]
        n = sum(map(sum, obs))
        dof = len(values) - 1
        if dof <= 0 or n == 0 or min(sum(obs[0]), sum(obs[1])) == 0:
            out[col] = (0.0, 1.0)
            continue
        col_tot = [obs[0][j] + obs[1][j] for j in range(len(values))]
        stat = 0.0
        for i in range(2):
            row = sum(obs[i])
            for j in range(len(values)):
                e = row * col_tot[j] / n
                diff = abs(obs[i][j] - e)
                if dof == 1:
                    diff -= min(0.5, diff)
                stat += diff * diff / e
        out[col] = (stat, gamma_q(dof / 2, stat / 2))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_chi_square_matches_independent_computation(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    want = expected(root)
    got = {r["feature"]: r for r in drift.drift_chi_square(spark, root).collect()}
    assert set(got) == set(want)
    for col, (stat, p) in want.items():
        assert got[col]["score"] == pytest.approx(round(stat, 6), abs=2e-6)
        assert got[col]["p_value"] == pytest.approx(round(p, 6), abs=2e-6)
        assert got[col]["is_drifted"] == (p < 0.05)


RANK = {"NONE": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_report_rolls_up_feature_drift(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = drift.feature_drift(spark, root).collect()
    drifted = sorted(r["feature"] for r in rows if r["is_drifted"])
    share = len(drifted) / len(rows)
    band = ("CRITICAL" if share >= 0.5 else "HIGH" if share >= 0.3 else "MEDIUM" if share >= 0.15
            else "LOW" if share > 0 else "NONE")
    worst = max((r["severity"] for r in rows), key=RANK.get)
    overall = max([worst, band], key=RANK.get)
    rep = drift.drift_report(spark, root).collect()
    assert len(rep) == 1
    r = rep[0]
    assert r["features"] == len(rows) and r["drifted"] == len(drifted)
    assert r["drift_share"] == pytest.approx(share, abs=1e-4)
    assert r["overall_severity"] == overall
    assert r["actionable"] == (overall in ("HIGH", "CRITICAL"))
    assert list(r["drifted_features"]) == drifted
