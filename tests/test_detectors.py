"""The vectorised detectors against plain step-by-step recurrences."""

import math

import numpy as np
import pytest

from tidewatch.functions import detectors as DT


def ph_naive(x, min_n=30, delta=0.005, thr=50.0, alpha=0.9999):
    out, n, s, U, V, mn, mx = [], 0, 0.0, 0.0, 0.0, math.inf, -math.inf
    for i, v in enumerate(x):
        n += 1
        s += v
        d = v - s / n
        U = alpha * U + d - delta
        V = alpha * V + d + delta
        mn, mx = min(mn, U), max(mx, V)
        if n >= min_n and (U - mn > thr or mx - V > thr):
            out.append(i)
            n, s, U, V, mn, mx = 0, 0.0, 0.0, 0.0, math.inf, -math.inf
    return out


def ddm_naive(x, min_n=30):
    out, n, e, best, pm, sm = [], 0, 0.0, math.inf, None, None
    for i, v in enumerate(x):
        n += 1
        e += v
        p = e / n
        s = math.sqrt(p * (1 - p) / n)
        if n < min_n:
            continue
        if p + s < best:
            best, pm, sm = p + s, p, s
        if p + s > pm + 3 * sm:
            out.append((i, "DRIFT"))
            n, e, best, pm, sm = 0, 0.0, math.inf, None, None
        elif p + s > pm + 2 * sm:
            out.append((i, "WARNING"))
    return out


def streams():
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.uniform(0, 0.3, 3000), rng.uniform(0.5, 1.0, 3000), rng.uniform(0, 0.2, 2000)])
    b = np.concatenate([(rng.random(2000) < 0.05), (rng.random(2000) < 0.4), (rng.random(500) < 0.02)]).astype(float)
    return a, b


def test_page_hinkley_matches_recurrence():
    a, _ = streams()
    got, _ = DT.page_hinkley(a, block=1000)
    assert got == ph_naive(a)
    assert got


def test_page_hinkley_state_carries_across_chunks():
    a, _ = streams()
    whole, _ = DT.page_hinkley(a)
    st, parts, off = None, [], 0
    for chunk in np.array_split(a, 7):
        al, st = DT.page_hinkley(chunk, st)
        parts += [off + i for i in al]
        off += len(chunk)
    assert parts == whole


def test_ddm_matches_recurrence_and_chunks():
    _, b = streams()
    got, _ = DT.ddm(b)
    assert got == ddm_naive(b)
    assert any(lv == "DRIFT" for _, lv in got)
    st, parts, off = None, [], 0
    for chunk in np.array_split(b, 5):
        al, st = DT.ddm(chunk, st)
        parts += [(off + i, lv) for i, lv in al]
        off += len(chunk)
    assert parts == got


def test_ddm_error_free_stream_is_silent():
    got, _ = DT.ddm(np.zeros(500))
    assert got == []


@pytest.mark.parametrize("split", [1, 3])
def test_adwin_finds_a_step_and_chunks_agree(split):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0.1, 0.05, 1000), rng.normal(0.8, 0.05, 1000)])
    whole, st_whole = DT.adwin(x)
    assert whole and 1000 <= whole[0] < 1200
    st, parts, off = None, [], 0
    for chunk in np.array_split(x, split):
        al, st = DT.adwin(chunk, st)
        parts += [off + i for i in al]
        off += len(chunk)
    assert parts == whole
    assert st["width"] == st_whole["width"]


def test_adwin_quiet_on_stationary_stream():
    x = np.random.default_rng(5).normal(0.3, 0.05, 3000)
    assert DT.adwin(x)[0] == []


def label_errors(root):
    """Matched label rows of each model version in arrival order, read with
    DuckDB through the label join's reference SQL."""
    from tests.compare import duck
    from tidewatch.plans import sql as SQL
    j = duck(root, SQL.load("join_labels"))
    return j.sort_values(["model_version_id", "received_at", "label_id"], kind="stable")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_hinkley_job_equals_recurrence_over_the_label_stream(spark, data_dir, scale):
    from tidewatch.plans import concept
    root = f"{data_dir}/{scale}"
    want = set()
    for v, g in label_errors(root).groupby("model_version_id"):
        for i in ph_naive(g["error"].to_numpy(float)):
            want.add((v, i + 1, g["label_id"].iloc[i]))
    got = {(r["model_version_id"], r["n"], r["label_id"]) for r in concept.concept_page_hinkley(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ddm_job_equals_recurrence_over_the_label_stream(spark, data_dir, scale):
    from tidewatch.plans import concept
    root = f"{data_dir}/{scale}"
    want = set()
    for v, g in label_errors(root).groupby("model_version_id"):
        x = g["is_error"].astype(bool).to_numpy().astype(float)
        for i, level in ddm_naive(x):
            want.add((v, i + 1, g["label_id"].iloc[i], level))
    got = {(r["model_version_id"], r["n"], r["label_id"], r["level"]) for r in concept.concept_ddm(spark, root).collect()}
    assert len(want) > 0
    assert got == want


def test_a_version_without_stored_state_is_processed_beside_continued_ones(spark):
    """Version b first appears after version a already has stored state:
    b's rows must still be scanned, from position 1."""
    import datetime as dt
    from tidewatch.operators import concept as CD
    a, b = streams()
    t0 = dt.datetime(2026, 3, 1)

    def frame(version, flags, start):
        return [(f"{version}-{i}", f"p-{version}-{i}", version, t0 + dt.timedelta(minutes=start + i),
                 float(v), bool(v)) for i, v in enumerate(flags)]
    schema = ("label_id string, prediction_row_id string, model_version_id string, received_at timestamp, "
              "error double, is_error boolean")
    first = spark.createDataFrame(frame("a", b[:1000], 0), schema)
    second = spark.createDataFrame(frame("a", b[1000:], 1000) + frame("b", b, 0), schema)
    pos1 = CD.positions(first)
    al1, st1 = CD.detect(pos1, None, ("DDM",))
    pos2 = CD.positions(second, offset=st1.select("model_version_id", "n"))
    al2, _ = CD.detect(pos2, st1, ("DDM",))
    got_b = {(r["n"], r["level"]) for r in al2.filter("model_version_id = 'b'").collect()}
    want_b = {(i + 1, level) for i, level in ddm_naive(b)}
    assert want_b and got_b == want_b
    got_a = {(r["n"], r["level"]) for r in al1.unionByName(al2).filter("model_version_id = 'a'").collect()}
    assert got_a == {(i + 1, level) for i, level in ddm_naive(b)}


def test_chunks_searched_at_once_give_the_alarms_of_the_recurrence(spark):
    """One version's stream is split over many tasks; others drift often or never."""
    import datetime as dt
    from tidewatch.operators import concept as CD
    a, b = streams()
    rng = np.random.default_rng(8)
    values = {"drifts": (a, b), "quiet": (rng.uniform(0, 0.1, 4000), np.tile([0.0, 1.0], 2000)), "short": (a[:7], b[:7]),
              "late": (np.concatenate([rng.uniform(0, 0.1, 6000), rng.uniform(0.8, 1, 900)]), (np.arange(6900) % 10 == 0) | (np.arange(6900) > 6100))}
    t0 = dt.datetime(2026, 3, 1)
    rows = [(f"{v}-{i}", v, t0 + dt.timedelta(seconds=i), i + 1, float(x), bool(y)) for v, (e, f) in values.items() for i, (x, y) in enumerate(zip(e, f))]
    errors = spark.createDataFrame(rows, "label_id string, model_version_id string, received_at timestamp, n long, error double, is_error boolean")
    alarms, states = CD.detect(errors, detectors=("PageHinkley", "DDM"), chunk_rows=300)
    got = {(r.model_version_id, r.detector, r.n, r.level) for r in alarms.collect()}
    want = set()
    for v, (e, f) in values.items():
        pairs = min(len(e), len(f))
        want |= {(v, "PageHinkley", i + 1, "DRIFT") for i in ph_naive(e[:pairs])}
        want |= {(v, "DDM", i + 1, level) for i, level in ddm_naive(f[:pairs].astype(float))}
    assert got == want and {v for v, *_ in want} >= {"drifts", "late"}
    assert any(d == "PageHinkley" for _, d, *_ in want)
    # a state stands behind every chunk, and the stream goes on from the last one
    last = {r.model_version_id: r.n for r in states.groupBy("model_version_id").agg({"n": "max"}).withColumnRenamed("max(n)", "n").collect()}
    assert last == {v: min(len(e), len(f)) for v, (e, f) in values.items()}
    assert states.where("model_version_id = 'quiet'").count() == 14


def test_ddm_in_blocks_equals_one_pass():
    x = (np.random.default_rng(3).random(5000) < np.repeat([0.1, 0.3, 0.15, 0.5, 0.2], 1000)).astype(float)
    whole, parts = DT.ddm(x, block=len(x)), DT.ddm(x, block=70)
    assert whole == parts and any(level == "DRIFT" for _, level in whole[0])


def test_searches_hold_numbers_only(spark):
    """A chunk reaches the detectors without the ids of its labels."""
    from tidewatch.operators import concept as CD
    rows = [("v", n, f"label-{n}", n / 10, n % 2, (n - 1) // 3) for n in range(7, 0, -1)]
    errors = spark.createDataFrame(rows, "model_version_id string, n long, label_id string, error double, is_error int, _chunk long")
    got = {tuple(r) for r in CD.packed(errors).selectExpr("_chunk", "string(n)", "string(error)", "string(is_error)").collect()}
    assert got == {(0, "[1, 2, 3]", "[0.1, 0.2, 0.3]", "[1.0, 0.0, 1.0]"), (1, "[4, 5, 6]", "[0.4, 0.5, 0.6]", "[0.0, 1.0, 0.0]"), (2, "[7]", "[0.7]", "[1.0]")}


def test_labels_are_matched_once(spark, sf):
    """Positions take several passes over the errors, so these are stored first."""
    from tidewatch.plans import concept
    assert not concept.error_stream(spark, sf).inputFiles()


def test_alarms_leave_a_task_packed(spark):
    """However many rows of a chunk are flagged, a task returns one row per
    detector and level, and starting without a state runs no Python."""
    import pyarrow as pa
    from tidewatch.operators import concept as CD
    _, x = streams()
    x = x.astype(float)
    want = {(i + 1, level) for i, level in ddm_naive(x)}
    block = pa.table({"model_version_id": ["v"], "_chunk": [0], "n": [np.arange(1, len(x) + 1)], "error": [x], "is_error": [x]})
    begins = pa.table({"_chunk": [0], "model_version_id": ["v"], "state": ["{}"]})
    got = CD._detect_group(("DDM",))(block, begins).to_pylist()
    assert len(got) <= 3 < len(want)
    assert {(n, r["level"]) for r in got for n in r["alarms"] or []} == want
    assert "ExistingRDD" not in CD.empty_state(spark)._jdf.queryExecution().executedPlan().toString()


def test_a_long_warning_takes_little_memory():
    """A stream that stays in warning flags nearly every row of a chunk."""
    import tracemalloc
    import pyarrow as pa
    from tidewatch.operators import concept as CD
    rows = 300_000
    x = (np.random.default_rng(1).random(rows) < np.where(np.arange(rows) < 20_000, 0.05, 0.054)).astype(float)
    block = pa.table({"model_version_id": ["v"], "_chunk": [0], "n": [np.arange(1, rows + 1)], "error": [x], "is_error": [x]})
    begins = pa.table({"_chunk": [0], "model_version_id": ["v"], "state": ["{}"]})
    tracemalloc.start()
    try:
        found = CD._detect_group(("DDM",))(block, begins)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found["alarms"][0]) > rows / 2
    assert most < 64 * rows
