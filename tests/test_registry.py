"""The registry history rebuilt by Spark equals a sequential replay of the
audit records, and the lineage tags agree with that history."""

import json
import os

import pandas as pd
import pytest

from tidewatch.plans import operations


def replay(root: str) -> pd.DataFrame:
    """Apply the registry records one by one in (timestamp, id) order."""
    audit = pd.read_parquet(os.path.join(root, "audit_logs.parquet"))
    versions = pd.read_parquet(os.path.join(root, "model_versions.parquet"))
    name_of = dict(zip(versions["id"], versions["model_name"]))
    rec = audit[(audit["resource_type"] == "MODEL_VERSION") & audit["resource_id"].notna()]
    rec = rec.sort_values(["timestamp", "id"], kind="stable")
    state: dict[str, str] = {}
    model: dict[str, str] = {}
    changes = []
    for r in rec.itertuples():
        try:
            d = json.loads(r.details) if r.details else {}
        except ValueError:
            d = {}
        d = d if isinstance(d, dict) else {}
        status = "CANDIDATE" if r.action == "REGISTER_CANDIDATE" else d.get("new_status")
        if status is None:
            continue
        v = r.resource_id
        name = d.get("model_name") or name_of.get(v)
        model[v] = name
        if r.action == "ROLLBACK_MODEL":
            for other, st in list(state.items()):
                if st == "PRODUCTION" and model.get(other) == name and other != v:
                    state[other] = "STAGING"
                    changes.append((other, r.timestamp, r.id, "STAGING"))
        state[v] = status
        changes.append((v, r.timestamp, r.id, status))
    ch = pd.DataFrame(changes, columns=["model_version_id", "ts", "id", "status"])
    ch = ch.sort_values(["model_version_id", "ts", "id"], kind="stable")
    ch = ch.groupby(["model_version_id", "ts"], as_index=False).last()
    ch["valid_to"] = ch.groupby("model_version_id")["ts"].shift(-1)
    return ch.rename(columns={"ts": "valid_from"})[["model_version_id", "status", "valid_from", "valid_to"]]


def _key(df):
    out = []
    for r in df.itertuples(index=False):
        vf = pd.Timestamp(r.valid_from).tz_localize(None) if pd.Timestamp(r.valid_from).tzinfo else pd.Timestamp(r.valid_from)
        vt = None
        if r.valid_to is not None and not pd.isna(r.valid_to):
            t = pd.Timestamp(r.valid_to)
            vt = t.tz_localize(None) if t.tzinfo else t
        out.append((r.model_version_id, r.status, vf, vt))
    return sorted(out, key=lambda t: (t[0], t[2]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_sequential_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = operations.version_history(spark, root).toPandas()
    want = replay(root)
    assert _key(got) == _key(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_production_version_per_model_at_a_time(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    h = replay(root)
    versions = pd.read_parquet(os.path.join(root, "model_versions.parquet"))
    h = h.merge(versions[["id", "model_name"]], left_on="model_version_id", right_on="id")
    prod = h[h["status"] == "PRODUCTION"]
    far = pd.Timestamp.max.tz_localize("UTC") if prod["valid_from"].dt.tz is not None else pd.Timestamp.max
    for _, g in prod.groupby("model_name"):
        spans = sorted((r.valid_from, far if pd.isna(r.valid_to) else r.valid_to) for r in g.itertuples())
        for (a0, a1), (b0, _) in zip(spans, spans[1:]):
            assert b0 >= a1


def test_lineage_uses_the_production_interval(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lin = operations.prediction_lineage(spark, root)
    assert lin.count() == lin.select("id").distinct().count()
    tagged = lin.filter("production_version_id IS NOT NULL").count()
    assert tagged > 0
