"""Distribution drift between a reference and a current table.

Every detector works on a long table ``(keys..., value)`` -- usually
``keys = ["feature"]`` after one unpivot of all feature columns -- so one
scan covers every feature and the number of jobs does not grow with the
number of columns.  ``keys`` may carry more grouping columns present on
both sides (say a model version); ``cur_by`` names columns present only on
the current side (say a day), each value of which is scored against the
same reference.

Raw detector outputs carry the unrounded statistic; ``drift_rows`` adds
method, rounding, threshold, severity and flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import freeze

from tidewatch.functions.columns import (DISTANCE_BANDS, PSI_BANDS, as_double, bounded_broadcast,
                                         severity_by_p, severity_by_score)
from tidewatch.functions.ranks import running_sums
from tidewatch.functions.stats import chi2_sf, ks_pvalue

# ---------------------------------------------------------------- long tables


def numeric_long(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot numeric columns to ``(ids..., feature, value double)``,
    dropping NULL and NaN."""
    ids = list(ids or [])
    base = df.select(*ids, *[as_double(c).alias(c) for c in cols])
    return (base.unpivot(ids, cols, "feature", "value")
            .filter(F.col("value").isNotNull()))


def categorical_long(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot categorical columns to ``(ids..., feature, value string)``,
    values compared as exact strings, NULL dropped."""
    ids = list(ids or [])
    base = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return (base.unpivot(ids, cols, "feature", "value")
            .filter(F.col("value").isNotNull()))


def _weight(long: DataFrame) -> F.Column:
    """Rows a long-format row stands for: its ``cnt`` column when the input
    is already counted per value, else 1."""
    return F.col("cnt") if "cnt" in long.columns else F.lit(1)


def _pooled_counts(ref: DataFrame, cur: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, distinct value) with reference and current counts."""
    both = (ref.select(*keys, "value", _weight(ref).alias("_r"), F.lit(0).alias("_c"))
            .unionByName(cur.select(*keys, "value", F.lit(0).alias("_r"), _weight(cur).alias("_c"))))
    return both.groupBy(*keys, "value").agg(F.sum("_r").alias("ref_n"), F.sum("_c").alias("cur_n"))


def _totals(long: DataFrame, keys: list[str], name: str) -> DataFrame:
    return long.groupBy(*keys).agg(F.sum(_weight(long)).alias(name))


def _spine(ref: DataFrame, cur: DataFrame, keys: list[str], spine: DataFrame | None) -> DataFrame:
    if spine is not None:
        return spine
    return ref.select(*keys).union(cur.select(*keys)).distinct()

# ------------------------------------------------------------------------ PSI


def value_counts(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per (keys, distinct value) with its row count ``cnt``: the
    one aggregate every order statistic of a side is read from."""
    return long.groupBy(*keys, F.col(value).alias("value")).agg(F.sum(_weight(long)).alias("cnt"))


def exact_quantiles(df: DataFrame, keys: list[str], qs: list[float], value: str = "value",
                    counted: bool = False) -> DataFrame:
    """Exact linearly interpolated quantiles (NumPy's default rule) of
    ``value`` per key group: one row per (keys, i) with ``q`` the i-th
    requested quantile.  Order statistics are read from exact running
    counts over distinct values, so no group is ever held in one task.
    With ``counted`` the input is already ``value_counts`` output."""
    if not keys:
        return exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], qs, value, counted).drop("_g")
    counts = df if counted else value_counts(df, keys, value)
    ranked = running_sums(counts, keys, "value", ["cnt"])
    stats = counts.groupBy(*keys).agg(F.sum("cnt").alias("n_ref"))
    n1 = (F.col("n_ref") - 1).cast("double")
    targets = F.array(*[
        F.struct(F.lit(i).alias("i"),
                 F.floor(F.lit(q) * n1).cast("long").alias("lo"),
                 (F.lit(q) * n1 - F.floor(F.lit(q) * n1)).alias("t"))
        for i, q in enumerate(qs)])
    tgt = stats.select(*keys, "n_ref", targets.alias("_targets"))
    r = ranked.join(tgt, keys).withColumn("_from", F.col("cum_cnt") - F.col("cnt"))
    r = r.withColumn("_to", F.col("cum_cnt") - 1)
    hit = F.filter("_targets", lambda s: (
        ((s["lo"] >= F.col("_from")) & (s["lo"] <= F.col("_to"))) |
        ((F.least(s["lo"] + 1, F.col("n_ref") - 1) >= F.col("_from")) &
         (F.least(s["lo"] + 1, F.col("n_ref") - 1) <= F.col("_to")))))
    e = (r.select(*keys, "value", "_from", "_to", "n_ref", F.explode(hit).alias("_t"))
         .withColumn("_hi_pos", F.least(F.col("_t.lo") + 1, F.col("n_ref") - 1)))
    per_q = (e.groupBy(*keys, F.col("_t.i").alias("i"))
             .agg(F.max(F.when((F.col("_t.lo") >= F.col("_from")) & (F.col("_t.lo") <= F.col("_to")),
                               F.col("value"))).alias("a"),
                  F.max(F.when((F.col("_hi_pos") >= F.col("_from")) & (F.col("_hi_pos") <= F.col("_to")),
                               F.col("value"))).alias("b"),
                  F.first("_t.t").alias("t")))
    # NumPy's lerp: a + (b - a) t below t = 0.5, b - (b - a)(1 - t) from there
    diff = F.col("b") - F.col("a")
    v = F.when(F.col("t") >= 0.5, F.col("b") - diff * (1 - F.col("t"))).otherwise(
        F.col("a") + diff * F.col("t"))
    return per_q.select(*keys, "i", v.alias("q"))


def quantile_edges(counts: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """Per key group, the sorted distinct linearly interpolated percentiles
    0, 100/bins, ..., 100 of the reference values (given as
    ``value_counts``), as ``edges array<double>``; also ``n_ref``,
    ``ref_min`` and ``ref_max``."""
    stats = counts.groupBy(*keys).agg(F.sum("cnt").alias("n_ref"), F.min("value").alias("ref_min"),
                                      F.max("value").alias("ref_max"))
    qs = [(k * (100 // bins) if 100 % bins == 0 else k * 100.0 / bins) / 100 for k in range(bins + 1)]
    edges = (exact_quantiles(counts, keys, qs, counted=True).groupBy(*keys)
             .agg(F.array_sort(F.array_distinct(F.collect_list("q"))).alias("edges")))
    return stats.join(edges, keys, "left")


def psi_bins(counts: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """Frozen reference bins per key group: ``inner`` edges (bin of x is the
    number of inner edges <= x), ``n_bins`` and ``n_ref``.  With a single
    distinct edge, eleven even edges from min to max + 1e-5 are used; the
    outer edges are always open (-inf, +inf)."""
    q = quantile_edges(counts, keys, bins)
    step = (F.col("ref_max") + F.lit(1e-5) - F.col("ref_min")) / F.lit(float(bins))
    even = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)),
                       lambda i: i.cast("double") * step + F.col("ref_min"))
    inner = F.when(F.size("edges") == 1, even).otherwise(
        F.slice("edges", 2, F.greatest(F.size("edges") - 2, F.lit(0))))
    # one row per key group, stored once: every later use sees the same
    # edges and the reference counts are not re-derived per branch
    return freeze(q.withColumn("inner", inner)
                  .withColumn("n_bins", F.size("inner") + 1)
                  .select(*keys, "n_ref", "inner", "n_bins"))


def _bin_of(value: str = "value") -> F.Column:
    v = F.col(value)
    return F.size(F.filter("inner", lambda e: e <= v))


def psi_reference(ref: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """Reference bins and shares per key group, one row per (keys, bin):
    ``inner``, ``n_bins``, ``n_ref``, ``bin``, ``ref_count``.  This small
    table is all a later comparison needs; store it to avoid rescanning the
    reference."""
    counts = value_counts(ref, keys)
    b = psi_bins(counts, keys, bins)
    binned = (counts.join(b.select(*keys, "inner"), keys)
              .withColumn("bin", _bin_of())
              .groupBy(*keys, "bin").agg(F.sum("cnt").alias("ref_count")))
    spine = b.select(*keys, "inner", "n_bins", "n_ref",
                     F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)).alias("bin"))
    # at most (groups x bins) rows, stored once for every comparison
    return freeze(spine.join(binned, [*keys, "bin"], "left").fillna(0, ["ref_count"]))


MAX_EDGE_GROUPS = 100_000


def bin_counts(reference: DataFrame, cur: DataFrame, keys: list[str], cur_by: list[str] | None = None) -> DataFrame:
    """Current rows counted per reference bin: ``(cur_by..., keys..., bin,
    cur_count)``.  Rows are binned where they are read, so the shuffle holds
    one count per bin, not the values."""
    g = list(cur_by or []) + keys
    edges = bounded_broadcast(reference.select(*keys, "inner").dropDuplicates(keys), MAX_EDGE_GROUPS)
    return (cur.join(edges, keys)
            .withColumn("bin", _bin_of())
            .groupBy(*g, "bin").agg(F.sum(_weight(cur)).alias("cur_count")))


def psi_from_bins(reference: DataFrame, cur_bins: DataFrame, n_cur: DataFrame, keys: list[str],
                  cur_by: list[str] | None = None, eps: float = 1e-4,
                  spine: DataFrame | None = None) -> DataFrame:
    """PSI from current bin counts ``(cur_by..., keys..., bin, cur_count)``
    and totals ``(cur_by..., keys..., n_cur)`` against stored reference
    bins.  Returns ``(cur_by..., keys..., score, n_ref, n_cur)``."""
    cur_by = list(cur_by or [])
    g = cur_by + keys
    ref_inner = reference.select(*keys, "n_bins", "n_ref").dropDuplicates(keys)
    groups = spine if spine is not None else n_cur.select(*g)
    groups = groups.join(n_cur, g, "left").join(ref_inner, keys, "left")
    cells = (groups.filter(F.col("n_bins").isNotNull())
             .select(*g, "n_ref", "n_cur", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)).alias("bin"))
             .join(reference.select(*keys, "bin", "ref_count"), [*keys, "bin"], "left")
             .join(cur_bins, [*g, "bin"], "left"))
    r = F.coalesce(F.col("ref_count"), F.lit(0)) / F.col("n_ref")
    c = F.coalesce(F.col("cur_count"), F.lit(0)) / F.col("n_cur")
    r = F.when(r == 0, F.lit(eps)).otherwise(r)
    c = F.when(c == 0, F.lit(eps)).otherwise(c)
    terms = cells.withColumn("_term", (c - r) * F.log(c / r))
    scores = terms.groupBy(*g).agg(F.sum("_term").alias("_s"))
    out = groups.join(scores, g, "left")
    empty = (F.coalesce(F.col("n_ref"), F.lit(0)) == 0) | (F.coalesce(F.col("n_cur"), F.lit(0)) == 0)
    return out.select(*g, F.when(empty, F.lit(0.0)).otherwise(F.col("_s")).alias("score"),
                      F.coalesce("n_ref", F.lit(0)).alias("n_ref"),
                      F.coalesce("n_cur", F.lit(0)).alias("n_cur"))


def psi_against(reference: DataFrame, cur: DataFrame, keys: list[str],
                cur_by: list[str] | None = None, eps: float = 1e-4,
                spine: DataFrame | None = None) -> DataFrame:
    """PSI of current values against stored reference bins
    (``psi_reference``).  Returns ``(cur_by..., keys..., score, n_ref,
    n_cur)`` with the unrounded score; an empty side scores 0."""
    g = list(cur_by or []) + keys
    bins = bin_counts(reference, cur, keys, cur_by)
    n_cur = bins.groupBy(*g).agg(F.sum("cur_count").alias("n_cur"))
    return psi_from_bins(reference, bins, n_cur, keys, cur_by, eps, spine)


def psi(ref: DataFrame, cur: DataFrame, keys: list[str], cur_by: list[str] | None = None,
        bins: int = 10, eps: float = 1e-4, spine: DataFrame | None = None) -> DataFrame:
    """Population stability index over reference-quantile bins."""
    return psi_against(psi_reference(ref, keys, bins), cur, keys, cur_by, eps, spine)

# ------------------------------------------------------------- KS, Wasserstein


def _cdf_table(ref: DataFrame, cur: DataFrame, keys: list[str], with_next: bool) -> DataFrame:
    pooled = _pooled_counts(ref, cur, keys)
    ranked = running_sums(pooled, keys, "value", ["ref_n", "cur_n"], with_next=with_next)
    n = (_totals(ref, keys, "n").join(_totals(cur, keys, "m"), keys, "full"))
    return (ranked.join(n, keys)
            .withColumn("F_ref", F.col("cum_ref_n") / F.col("n"))
            .withColumn("F_cur", F.col("cum_cur_n") / F.col("m")))


def ks(ref: DataFrame, cur: DataFrame, keys: list[str], spine: DataFrame | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic D over the pooled distinct
    values, with its asymptotic p-value.  Fewer than two values on a side
    gives D 0 and p 1.  Returns ``(keys..., score, p_value, n, m)``."""
    t = _cdf_table(ref, cur, keys, with_next=False)
    d = t.groupBy(*keys).agg(F.max(F.abs(F.col("F_ref") - F.col("F_cur"))).alias("_d"))
    n = _totals(ref, keys, "n").join(_totals(cur, keys, "m"), keys, "full")
    out = _spine(ref, cur, keys, spine).join(n, keys, "left").join(d, keys, "left")
    n_, m_ = F.coalesce("n", F.lit(0)), F.coalesce("m", F.lit(0))
    small = (n_ < 2) | (m_ < 2)
    return out.select(*keys,
                      F.when(small, 0.0).otherwise(F.col("_d")).alias("score"),
                      F.when(small, 1.0).otherwise(ks_pvalue("_d", n_, m_)).alias("p_value"),
                      n_.alias("n"), m_.alias("m"))


def wasserstein(ref: DataFrame, cur: DataFrame, keys: list[str],
                spine: DataFrame | None = None) -> DataFrame:
    """Earth mover's distance between the empirical distributions, divided
    by the reference population standard deviation when that exceeds 1e-8.
    Either side may be counted (a ``cnt`` column per distinct value).
    Returns ``(keys..., score, raw, n, m)``."""
    t = _cdf_table(ref, cur, keys, with_next=True)
    w = (t.withColumn("_w", F.abs(F.col("F_ref") - F.col("F_cur")) *
                      F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0)))
         .groupBy(*keys).agg(F.sum("_w").alias("raw")))
    if "cnt" in ref.columns:
        # counted input: population deviation in two passes over the counts
        mu = ref.groupBy(*keys).agg((F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("_mu"),
                                    F.sum("cnt").alias("n"))
        sd = (ref.join(mu, keys).groupBy(*keys)
              .agg(F.sqrt(F.sum(F.col("cnt") * (F.col("value") - F.col("_mu")) ** 2) / F.first("n")).alias("_sd"),
                   F.first("n").alias("n")))
    else:
        sd = ref.groupBy(*keys).agg(F.stddev_pop("value").alias("_sd"), F.count("*").alias("n"))
    m = _totals(cur, keys, "m")
    out = _spine(ref, cur, keys, spine).join(sd, keys, "left").join(m, keys, "left").join(w, keys, "left")
    empty = (F.coalesce("n", F.lit(0)) == 0) | (F.coalesce("m", F.lit(0)) == 0)
    scaled = F.when(F.col("_sd") > 1e-8, F.col("raw") / F.col("_sd")).otherwise(F.col("raw"))
    return out.select(*keys, F.when(empty, 0.0).otherwise(scaled).alias("score"),
                      F.when(empty, 0.0).otherwise(F.col("raw")).alias("raw"),
                      F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("m", F.lit(0)).alias("m"))

# ------------------------------------------------------------ Jensen-Shannon


def jensen_shannon(ref: DataFrame, cur: DataFrame, keys: list[str], bins: int = 20,
                   spine: DataFrame | None = None) -> DataFrame:
    """Jensen-Shannon divergence (natural logs) over ``bins`` equal-width
    bins of the pooled range, the last bin closed.  A constant column has
    one bin.  Returns ``(keys..., score, n, m)``."""
    pooled = _pooled_counts(ref, cur, keys)
    rng = pooled.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                    F.sum("ref_n").alias("n"), F.sum("cur_n").alias("m"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    edges = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)),
                        lambda i: i.cast("double") * step + F.col("_lo"))
    rng = rng.withColumn("inner", F.when(F.col("_hi") > F.col("_lo"), edges)
                         .otherwise(F.array().cast("array<double>")))
    binned = (pooled.join(rng.select(*keys, "inner", "n", "m"), keys)
              .withColumn("bin", _bin_of())
              .groupBy(*keys, "bin")
              .agg(F.try_divide(F.sum("ref_n"), F.first("n")).alias("p"),
                   F.try_divide(F.sum("cur_n"), F.first("m")).alias("q")))
    mid = (F.col("p") + F.col("q")) / 2
    kl_p = F.when(F.col("p") > 0, F.col("p") * F.log(F.col("p") / mid)).otherwise(0.0)
    kl_q = F.when(F.col("q") > 0, F.col("q") * F.log(F.col("q") / mid)).otherwise(0.0)
    s = binned.groupBy(*keys).agg((0.5 * F.sum(kl_p) + 0.5 * F.sum(kl_q)).alias("_s"))
    out = _spine(ref, cur, keys, spine).join(rng.select(*keys, "n", "m"), keys, "left").join(s, keys, "left")
    empty = (F.coalesce("n", F.lit(0)) == 0) | (F.coalesce("m", F.lit(0)) == 0)
    return out.select(*keys, F.when(empty, 0.0).otherwise(F.greatest(F.col("_s"), F.lit(0.0))).alias("score"),
                      F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("m", F.lit(0)).alias("m"))

# --------------------------------------------------------- categorical tests


def _categorical_cells(ref: DataFrame, cur: DataFrame, keys: list[str], cur_by: list[str]):
    """Per (cur_by, keys, value present in current): reference and current
    counts.  Values seen only in the reference are handled in closed form,
    so no reference value list is repeated per current group."""
    g = cur_by + keys
    rc = ref.groupBy(*keys, "value").agg(F.sum(_weight(ref)).alias("o_ref"))
    cc = cur.groupBy(*g, "value").agg(F.sum(_weight(cur)).alias("o_cur"))
    rt = rc.groupBy(*keys).agg(F.sum("o_ref").alias("n_ref"), F.count("*").alias("k_ref"))
    ct = cc.groupBy(*g).agg(F.sum("o_cur").alias("n_cur"))
    cells = cc.join(rc, [*keys, "value"], "left").fillna(0, ["o_ref"])
    return cells, rt, ct


def _cat_groups(rt, ct, keys, cur_by, spine):
    if spine is not None:
        return spine
    if cur_by:
        return ct.select(*cur_by, *keys)
    return ct.select(*keys).union(rt.select(*keys)).distinct()


def chi_square(ref: DataFrame, cur: DataFrame, keys: list[str], cur_by: list[str] | None = None,
               spine: DataFrame | None = None) -> DataFrame:
    """Chi-square test of the 2 x k table of value counts over the union of
    values (dof = k - 1, Yates' correction at dof 1, statistic 0 and p 1 at
    dof 0 or with an empty side).  Returns ``(cur_by..., keys..., score,
    p_value, dof)``."""
    cur_by = list(cur_by or [])
    g = cur_by + keys
    cells, rt, ct = _categorical_cells(ref, cur, keys, cur_by)
    cells = cells.join(ct, g).join(rt, keys, "left").fillna(0, ["n_ref", "k_ref"])
    n_all = F.col("n_ref") + F.col("n_cur")
    tot = F.col("o_ref") + F.col("o_cur")
    e_ref = F.col("n_ref") * tot / n_all
    e_cur = F.col("n_cur") * tot / n_all
    d = F.abs(F.col("o_cur") - e_cur)
    d_y = d - F.least(F.lit(0.5), d)
    inv = F.when(e_ref > 0, 1 / e_ref).otherwise(0.0) + 1 / e_cur
    per = cells.groupBy(*g).agg(
        F.sum(d * d * inv).alias("_plain"), F.sum(d_y * d_y * inv).alias("_yates"),
        F.count("*").alias("_k_cur"), F.count_if(F.col("o_ref") > 0).alias("_common"),
        F.sum("o_ref").alias("_ref_common"))
    groups = _cat_groups(rt, ct, keys, cur_by, spine)
    out = (groups.join(ct, g, "left").join(rt, keys, "left").join(per, g, "left")
           .fillna(0, ["n_ref", "k_ref", "n_cur", "_k_cur", "_common", "_ref_common"]))
    ref_only_n = F.col("n_ref") - F.col("_ref_common")
    ref_only_k = F.col("k_ref") - F.col("_common")
    k = F.col("_k_cur") + ref_only_k
    dof = k - 1
    n_all = F.col("n_ref") + F.col("n_cur")
    # a value seen only in the reference with count a adds a * n_cur / n_ref;
    # under Yates (k = 2) there is at most one such value and a = ref_only_n
    a_dev = ref_only_n * F.col("n_cur") / n_all
    a_y = a_dev - F.least(F.lit(0.5), a_dev)
    a_inv = F.when(ref_only_n > 0, n_all / (F.col("n_ref") * ref_only_n) + n_all / (F.col("n_cur") * ref_only_n))
    ref_only_plain = F.when(ref_only_n > 0, ref_only_n * F.col("n_cur") / F.col("n_ref")).otherwise(0.0)
    ref_only_yates = F.when(ref_only_n > 0, a_y * a_y * a_inv).otherwise(0.0)
    stat = F.when(dof == 1, F.coalesce("_yates", F.lit(0.0)) + ref_only_yates).otherwise(
        F.coalesce("_plain", F.lit(0.0)) + ref_only_plain)
    empty = (F.col("n_ref") == 0) | (F.col("n_cur") == 0) | (dof <= 0)
    res = out.select(*g, F.when(empty, 0.0).otherwise(stat).alias("score"),
                     F.when(empty, 0).otherwise(dof).cast("long").alias("dof"), "n_ref", "n_cur")
    return res.withColumn("p_value", F.when(F.col("dof") <= 0, F.lit(1.0))
                          .otherwise(chi2_sf(F.col("score"), F.col("dof").cast("double"))))


def total_variation(ref: DataFrame, cur: DataFrame, keys: list[str], cur_by: list[str] | None = None,
                    spine: DataFrame | None = None) -> DataFrame:
    """Total variation distance 0.5 * sum |p - q| over the union of values.
    Returns ``(cur_by..., keys..., score)``."""
    cur_by = list(cur_by or [])
    g = cur_by + keys
    cells, rt, ct = _categorical_cells(ref, cur, keys, cur_by)
    cells = cells.join(ct, g).join(rt, keys, "left").fillna(0, ["n_ref"])
    p = F.when(F.col("n_ref") > 0, F.col("o_ref") / F.col("n_ref")).otherwise(0.0)
    q = F.col("o_cur") / F.col("n_cur")
    per = cells.groupBy(*g).agg(F.sum(F.abs(p - q)).alias("_sum"), F.sum("o_ref").alias("_ref_common"))
    groups = _cat_groups(rt, ct, keys, cur_by, spine)
    out = groups.join(ct, g, "left").join(rt, keys, "left").join(per, g, "left").fillna(
        0, ["n_ref", "n_cur", "_ref_common"])
    ref_only = F.when(F.col("n_ref") > 0, (F.col("n_ref") - F.col("_ref_common")) / F.col("n_ref")).otherwise(0.0)
    empty = (F.col("n_ref") == 0) | (F.col("n_cur") == 0)
    return out.select(*g, F.when(empty, 0.0).otherwise(0.5 * (F.coalesce("_sum", F.lit(0.0)) + ref_only))
                      .alias("score"), "n_ref", "n_cur")

# ------------------------------------------------------------- result rows


def drift_rows(raw: DataFrame, method: str, group: list[str], threshold: float | None = None,
               alpha: float | None = None, places: int = 6, keep_raw: bool = False) -> DataFrame:
    """Standard drift result columns from a raw detector output:
    ``(group..., method, score, threshold, p_value, severity, is_drifted)``.

    PSI: severity from the score bands, drifted at score >= 0.1 whatever the
    threshold.  Tests (``alpha``): severity from p-value bands, drifted at
    p < alpha.  Distances: severity from the distance bands, drifted at
    score >= threshold.  Severity is decided on unrounded values."""
    s = F.col("score")
    if method == "PSI":
        sev, flag, thr, p = severity_by_score(s, PSI_BANDS), s >= 0.1, threshold or 0.1, None
    elif alpha is not None:
        sev, flag, thr, p = severity_by_p("p_value", alpha), F.col("p_value") < alpha, alpha, "p_value"
    else:
        sev, flag, thr, p = severity_by_score(s, DISTANCE_BANDS), s >= threshold, threshold, None
    return raw.select(
        *group, F.lit(method).alias("method"), F.round(s, places).alias("score"),
        F.lit(float(thr)).alias("threshold"),
        (F.round(F.col(p), places) if p else F.lit(None).cast("double")).alias("p_value"),
        sev.alias("severity"), flag.alias("is_drifted"),
        *([s.alias("raw_score"), (F.col(p) if p else F.lit(None).cast("double")).alias("raw_p_value")]
          if keep_raw else []))


def feature_spine(spark, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature string")


def report_rollup(results: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Roll feature results up to a report per ``by`` group: number of
    features and drifted ones, drifted share, overall severity (the higher
    of the worst feature and the share band), actionable flag (HIGH or
    CRITICAL) and the sorted drifted feature names."""
    from tidewatch.functions.columns import severity_name, severity_rank, share_severity
    by = list(by or [])
    agg = results.groupBy(*by).agg(
        F.count("*").alias("features"), F.count_if("is_drifted").alias("drifted"),
        F.max(severity_rank("severity")).alias("_worst"),
        F.array_sort(F.collect_list(F.when(F.col("is_drifted"), F.col("feature")))).alias("drifted_features"))
    share = F.col("drifted") / F.col("features")
    out = (agg.withColumn("drift_share", share)
           .withColumn("_share_rank", severity_rank(share_severity("drift_share")))
           .withColumn("overall_severity", severity_name(F.greatest("_worst", "_share_rank")))
           .withColumn("actionable", F.col("overall_severity").isin("HIGH", "CRITICAL")))
    return out.select(*by, F.col("features").cast("long"), F.col("drifted").cast("long"),
                      "drift_share", "overall_severity", "actionable", "drifted_features")


def trend(scores: DataFrame, by: list[str], order: str, tol: float = 0.01) -> DataFrame:
    """'up', 'down' or 'stable' against the previous scored row of each
    group; the first row is 'stable'."""
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag("score").over(w)
    return scores.withColumn(
        "trend", F.when(prev.isNull(), "stable").when(F.col("score") - prev > tol, "up")
        .when(prev - F.col("score") > tol, "down").otherwise("stable"))
