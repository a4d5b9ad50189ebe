"""Sequential change detectors over one ordered stream of values.

Each detector is a pure function ``(values, state) -> (alarms, state)``
over a NumPy array, so the same code serves batch jobs (one chunk of a
model version's stream per call) and streaming jobs (one micro-batch per
call); the state is a small dict that round-trips through JSON.

Page-Hinkley and DDM are evaluated in closed form between resets with
cumulative sums, so a chunk costs a few vectorised passes per alarm rather
than a Python step per row.  ADWIN keeps its exponential histogram of
buckets and steps per row.

Sources: Page (1954) for Page-Hinkley; Gama et al. (2004) for DDM; Bifet
and Gavalda (2007) for ADWIN.
"""

from __future__ import annotations

import math

import numpy as np

# ------------------------------------------------------------- Page-Hinkley

PH_DEFAULTS = {"min_n": 30, "delta": 0.005, "threshold": 50.0, "alpha": 0.9999}


def ph_state() -> dict:
    return {"n": 0, "sum": 0.0, "U": 0.0, "V": 0.0, "minU": None, "maxV": None}


def _ph_levels(x, st, p):
    """Row numbers and both running levels over ``x`` from state ``st``."""
    alpha, delta = p["alpha"], p["delta"]
    m = len(x)
    n = st["n"] + np.arange(1, m + 1)
    mean = (st["sum"] + np.cumsum(x)) / n
    d = x - mean
    # U_t = alpha U_{t-1} + d_t - delta, written as a scaled prefix sum
    k = np.arange(1, m + 1)
    scale = alpha ** k
    U = scale * (st["U"] + np.cumsum((d - delta) / scale))
    V = scale * (st["V"] + np.cumsum((d + delta) / scale))
    return n, U, V


def _ph_segment(x, st, p):
    """Run from state ``st`` over ``x``; return (index of the first alarm or
    -1, state after that row or after the last row)."""
    thr, min_n, m = p["threshold"], p["min_n"], len(x)
    n, U, V = _ph_levels(x, st, p)
    minU = np.minimum.accumulate(U)
    maxV = np.maximum.accumulate(V)
    if st["minU"] is not None:
        minU = np.minimum(minU, st["minU"])
        maxV = np.maximum(maxV, st["maxV"])
    hit = (n >= min_n) & ((U - minU > thr) | (maxV - V > thr))
    idx = int(np.argmax(hit)) if hit.any() else -1
    last = idx if idx >= 0 else m - 1
    new = {"n": int(n[last]), "sum": float(st["sum"] + np.sum(x[:last + 1])), "U": float(U[last]),
           "V": float(V[last]), "minU": float(minU[last]), "maxV": float(maxV[last])}
    return idx, new


def page_hinkley(x: np.ndarray, state: dict | None = None, params: dict | None = None,
                 block: int = 50_000):
    """Drift positions (0-based within ``x``) and the state after ``x``.
    After a drift all state resets."""
    p = {**PH_DEFAULTS, **(params or {})}
    st = dict(state or ph_state())
    x = np.asarray(x, dtype=float)
    alarms, pos = [], 0
    while pos < len(x):
        seg = x[pos:pos + block]
        idx, st = _ph_segment(seg, st, p)
        if idx >= 0:
            alarms.append(pos + idx)
            st = ph_state()
            pos += idx + 1
        else:
            pos += len(seg)
    return alarms, st

# ---------------------------------------------------------------------- DDM


DDM_DEFAULTS = {"min_n": 30, "warn": 2.0, "drift": 3.0}


def ddm_state() -> dict:
    return {"n": 0, "errors": 0.0, "p_min": None, "s_min": None}


def _ddm_segment(x, st, p):
    m = len(x)
    n = st["n"] + np.arange(1, m + 1)
    pr = (st["errors"] + np.cumsum(x)) / n
    s = np.sqrt(pr * (1 - pr) / n)
    ps = np.where(n >= p["min_n"], pr + s, np.inf)
    best0 = np.inf if st["p_min"] is None else st["p_min"] + st["s_min"]
    # running minimum of p + s; the earliest index wins ties
    run = np.minimum.accumulate(np.concatenate([[best0], ps]))[1:]
    prev = np.concatenate([[best0], run[:-1]])
    improved = ps < prev
    src = np.where(improved, np.arange(m), -1)
    src = np.maximum.accumulate(src)
    have = src >= 0
    pm = np.where(have, pr[np.maximum(src, 0)], np.nan if st["p_min"] is None else st["p_min"])
    sm = np.where(have, s[np.maximum(src, 0)], np.nan if st["s_min"] is None else st["s_min"])
    tested = (n >= p["min_n"]) & ~np.isnan(pm)
    drift = tested & (pr + s > pm + p["drift"] * sm)
    warn = tested & ~drift & (pr + s > pm + p["warn"] * sm)
    idx = int(np.argmax(drift)) if drift.any() else -1
    last = idx if idx >= 0 else m - 1
    new = {"n": int(n[last]), "errors": float(st["errors"] + np.sum(x[:last + 1])),
           "p_min": None if np.isnan(pm[last]) else float(pm[last]),
           "s_min": None if np.isnan(sm[last]) else float(sm[last])}
    return idx, np.flatnonzero(warn[:last + 1]), new


def ddm_positions(x: np.ndarray, state: dict | None = None, params: dict | None = None,
                  block: int = 50_000):
    """The positions of warnings, those of drifts, and the state after ``x``;
    the state resets after a drift.  A stream can stay in warning for most of
    its rows, so positions are arrays."""
    p = {**DDM_DEFAULTS, **(params or {})}
    st = dict(state or ddm_state())
    x = np.asarray(x, dtype=float)
    warnings, drifts, pos = [np.empty(0, dtype=int)], [], 0
    while pos < len(x):
        seg = x[pos:pos + block]
        idx, warned, st = _ddm_segment(seg, st, p)
        warnings.append(pos + warned)
        if idx >= 0:
            drifts.append(pos + idx)
            st = ddm_state()
            pos += idx + 1
        else:
            pos += len(seg)
    return np.concatenate(warnings), np.array(drifts, dtype=int), st


def ddm(x: np.ndarray, state: dict | None = None, params: dict | None = None,
        block: int = 50_000):
    """(position, 'WARNING' | 'DRIFT') rows in order and the state after ``x``."""
    warnings, drifts, st = ddm_positions(x, state, params, block)
    return sorted([(i, "WARNING") for i in warnings] + [(i, "DRIFT") for i in drifts]), st

# -------------------------------------------------------------------- ADWIN


ADWIN_DEFAULTS = {"delta": 0.002, "max_buckets": 5, "clock": 32, "min_side": 5}


def adwin_state() -> dict:
    # levels[i] holds buckets of 2**i rows as [total, variance] pairs, oldest first
    return {"levels": [], "width": 0, "total": 0.0, "variance": 0.0, "ticks": 0}


def _adwin_insert(st, v, max_buckets):
    levels = st["levels"]
    if not levels:
        levels.append([])
    if st["width"] > 0:
        mean = st["total"] / st["width"]
        st["variance"] += st["width"] * (v - mean) ** 2 / (st["width"] + 1)
    st["width"] += 1
    st["total"] += v
    levels[0].append([v, 0.0])
    i = 0
    while i < len(levels) and len(levels[i]) > max_buckets:
        (t1, v1), (t2, v2) = levels[i][0], levels[i][1]
        n = 2 ** i
        merged = [t1 + t2, v1 + v2 + n * n * (t1 / n - t2 / n) ** 2 / (2 * n)]
        del levels[i][:2]
        if i + 1 == len(levels):
            levels.append([])
        levels[i + 1].append(merged)
        i += 1


def _adwin_drop_oldest(st):
    levels = st["levels"]
    i = len(levels) - 1
    while i >= 0 and not levels[i]:
        i -= 1
    t, var = levels[i].pop(0)
    n = 2 ** i
    w = st["width"]
    mean_rest = (st["total"] - t) / (w - n) if w > n else 0.0
    st["variance"] -= var + n * (w - n) * (t / n - mean_rest) ** 2 / w
    st["variance"] = max(st["variance"], 0.0)
    st["width"] -= n
    st["total"] -= t
    while levels and not levels[-1]:
        levels.pop()


def _adwin_cut(st, p) -> bool:
    """True when some split of the window has means further apart than the
    bound; drops the oldest bucket in that case."""
    w = st["width"]
    if w < 2 * p["min_side"]:
        return False
    var = st["variance"] / w
    L = math.log(2.0 * math.log(w) / p["delta"])
    n0, t0 = 0, 0.0
    for i in range(len(st["levels"]) - 1, -1, -1):
        for t, _ in st["levels"][i]:
            n0 += 2 ** i
            t0 += t
            n1 = w - n0
            if n1 < p["min_side"]:
                return False
            if n0 < p["min_side"]:
                continue
            m = 1.0 / (1.0 / n0 + 1.0 / n1)
            eps = math.sqrt(2.0 * var * L / m) + 2.0 * L / (3.0 * m)
            if abs(t0 / n0 - (st["total"] - t0) / n1) > eps:
                _adwin_drop_oldest(st)
                return True
    return False


def adwin(x: np.ndarray, state: dict | None = None, params: dict | None = None):
    """Drift positions and the state after ``x``.  Every ``clock`` rows the
    window is cut while two sub-windows differ; each cut drops the oldest
    rows and counts as one drift at that row."""
    p = {**ADWIN_DEFAULTS, **(params or {})}
    st = state or adwin_state()
    st = {"levels": [list(map(list, lv)) for lv in st["levels"]], "width": st["width"],
          "total": st["total"], "variance": st["variance"], "ticks": st["ticks"]}
    alarms = []
    for pos, v in enumerate(np.asarray(x, dtype=float)):
        _adwin_insert(st, float(v), p["max_buckets"])
        st["ticks"] += 1
        if st["ticks"] % p["clock"] == 0:
            cut = False
            while _adwin_cut(st, p):
                cut = True
            if cut:
                alarms.append(pos)
    return alarms, st

# --------------------------------------------------------------- block scan

# Between two drifts a detector's state at any row follows from sums and minima
# over the rows before it.  Blocks of a stream can so find the states they begin
# with from summaries of one another, in three stages, each of which needs what
# the one before it has settled:
#   0  how many rows came before, and their sum
#   1  Page-Hinkley's running levels; DDM's least error rate
#   2  the extremes of Page-Hinkley's levels
SCANNED = {"ph": ph_state, "ddm": ddm_state}
SETTLED = {"ph": [("n", "sum"), ("U", "V"), ("minU", "maxV")], "ddm": [("n", "errors"), ("p_min", "s_min"), ()]}


def summarise(detector: str, x: np.ndarray, state: dict, stage: int, block: int = 50_000) -> dict:
    """What a block that begins in ``state``, as far as settled, adds to it."""
    if stage == 0:
        return {"rows": len(x), "sum": float(x.sum())}
    if detector == "ddm":
        n = state["n"] + np.arange(1, len(x) + 1)
        p = (state["errors"] + np.cumsum(x)) / n
        s = np.sqrt(p * (1 - p) / n)
        least = int(np.argmin(np.where(n >= DDM_DEFAULTS["min_n"], p + s, np.inf))) if len(x) else 0
        known = stage == 1 and len(x) and n[-1] >= DDM_DEFAULTS["min_n"]
        return {"p": float(p[least]), "s": float(s[least])} if known else {}
    st = {**state, "U": 0.0, "V": 0.0} if stage == 1 else dict(state)
    low, high = np.inf, -np.inf
    for at in range(0, len(x), block):
        part = x[at:at + block]
        n, U, V = _ph_levels(part, st, PH_DEFAULTS)
        low, high = min(low, float(U.min())), max(high, float(V.max()))
        st = {"n": int(n[-1]), "sum": st["sum"] + float(part.sum()), "U": float(U[-1]), "V": float(V[-1])}
    if stage == 1:
        return {"shrink": PH_DEFAULTS["alpha"] ** len(x), "U": st["U"], "V": st["V"]}
    return {"low": low, "high": high}


def carry(detector: str, state: dict, summary: dict, stage: int) -> dict:
    """The state behind a block, as far as ``stage`` settles it."""
    st = dict(state)
    if stage == 0:
        st["n"] += summary["rows"]
        st["sum" if detector == "ph" else "errors"] += summary["sum"]
    elif detector == "ddm":
        if summary and (st["p_min"] is None or summary["p"] + summary["s"] < st["p_min"] + st["s_min"]):
            st["p_min"], st["s_min"] = summary["p"], summary["s"]
    elif stage == 1:
        st["U"], st["V"] = (summary["shrink"] * st[k] + summary[k] for k in "UV")
    else:
        st["minU"] = min(summary["low"], np.inf if st["minU"] is None else st["minU"])
        st["maxV"] = max(summary["high"], -np.inf if st["maxV"] is None else st["maxV"])
    return st
