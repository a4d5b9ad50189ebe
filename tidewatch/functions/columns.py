"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Severity levels of drift results, lowest first; the rank is the position.
SEVERITIES = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]

# Score bands of the distance-type detectors: upper bounds for NONE, LOW,
# MEDIUM and HIGH; anything above is CRITICAL.
PSI_BANDS = (0.1, 0.2, 0.3, 0.5)
DISTANCE_BANDS = (0.05, 0.1, 0.2, 0.35)
# p-value bands of the tests: NONE at p >= alpha, then LOW, MEDIUM, HIGH.
P_BANDS = (0.01, 0.001, 1e-5)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_by_score(score: str | Column, bands=PSI_BANDS) -> Column:
    s = col(score)
    b0, b1, b2, b3 = bands
    return (F.when(s < b0, "NONE").when(s < b1, "LOW").when(s < b2, "MEDIUM")
            .when(s < b3, "HIGH").otherwise("CRITICAL"))


def severity_by_p(p: str | Column, alpha: float = 0.05) -> Column:
    p = col(p)
    b1, b2, b3 = P_BANDS
    return (F.when(p >= alpha, "NONE").when(p >= b1, "LOW").when(p >= b2, "MEDIUM")
            .when(p >= b3, "HIGH").otherwise("CRITICAL"))


def severity_rank(sev: str | Column) -> Column:
    s = col(sev)
    expr = F.lit(None).cast("int")
    for i, name in enumerate(SEVERITIES):
        expr = F.when(s == name, F.lit(i)).otherwise(expr)
    return expr


def severity_name(rank: str | Column) -> Column:
    r = col(rank)
    return F.element_at(F.array(*[F.lit(s) for s in SEVERITIES]), r + 1)


def share_severity(share: str | Column) -> Column:
    """Severity of the share of drifted features in a report."""
    s = col(share)
    return (F.when(s >= 0.5, "CRITICAL").when(s >= 0.3, "HIGH")
            .when(s >= 0.15, "MEDIUM").when(s > 0, "LOW").otherwise("NONE"))


def no_nan(c: str | Column) -> Column:
    """NULL in place of NaN; NaN sorts above every number in Spark."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def as_double(c: str | Column) -> Column:
    return no_nan(col(c).cast("double"))


def ts_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session
    time zone.  Accepts ``datetime`` or ISO text such as ``2026-03-30``."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def hours_between(end: str | Column, start: str | Column) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(3_600_000_000.0)


def hash_uniform(key: str | Column, salt: str) -> Column:
    """A uniform number in [0, 1) from the first 8 hex digits of
    ``md5('<salt>:<key>')``; stable across runs, engines and partitionings."""
    h = F.md5(F.concat(F.lit(f"{salt}:"), col(key).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def hash_bucket(key: str | Column, buckets: int = 100, salt: str = "route") -> Column:
    """A stable integer bucket 0..buckets-1 of a key."""
    return F.floor(hash_uniform(key, salt) * buckets).cast("int")


def safe_div(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, with ``zero`` when the denominator is 0 or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(zero))


def json_is_empty(c: str | Column) -> Column:
    """True for NULL, blank, unparsable or key-less JSON objects."""
    c = col(c)
    keys = F.json_object_keys(c)
    return c.isNull() | (F.trim(c) == "") | keys.isNull() | (F.size(keys) == 0)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it provably holds at most ``max_rows`` rows;
    otherwise leave the join strategy to the planner (sort-merge or shuffled
    hash join).  The check reads at most ``max_rows + 1`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
