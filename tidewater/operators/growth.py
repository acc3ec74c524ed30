"""Epidemic growth: clean daily series, level rollups, changes, expanding prefixes and logistic fits.

Cleaning, rollups and day-over-day changes are native aggregations and windows. Curve
fitting turns each series into one row (its points, bounded by the number of days, not by
the number of areas), spreads the rows over all cores and fits them in ``mapInPandas``. The fitter is a bounded Levenberg–Marquardt on the log error, vectorized over many
starting points in NumPy; when tracking a series over expanding prefixes, each prefix also
starts from the previous prefix's solution.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import ship_package, spread

MEASURES = ["total_cases", "deaths", "hospitalized"]

#: Series whose prefixes are fitted together; more would leave the processor's cache.
TOGETHER = 32


# ---------------------------------------------------------------- series

def dedup_daily(counts: DataFrame) -> DataFrame:
    """One row per (area, day): the latest report of the day, then the largest total."""
    day = F.to_date("reported_at")
    latest = (counts.withColumn("day", day)
              .groupBy("area_id", "day")
              .agg(F.max(F.struct("reported_at", "total_cases", "deaths", "hospitalized", "region_name",
                                  "country")).alias("r")))
    return latest.select("area_id", "day", "r.region_name", "r.country", "r.total_cases", "r.deaths",
                         "r.hospitalized")


def daily_series(counts: DataFrame) -> DataFrame:
    """Deduplicated daily rows per area from its first day with cases, numbered t = 0, 1, ..."""
    daily = dedup_daily(counts)
    per_area = Window.partitionBy("area_id")
    started = (daily.withColumn("first_day", F.min(F.when(F.col("total_cases") > 0, F.col("day"))).over(per_area))
               .where(F.col("day") >= F.col("first_day")))
    t = F.row_number().over(Window.partitionBy("area_id").orderBy("day")) - 1
    return started.select("area_id", "day", t.cast("int").alias("t"), "region_name", "total_cases", "deaths",
                          "hospitalized")


def series_by_level(counts: DataFrame) -> DataFrame:
    """Daily sums for the nation, each region and each area, as long (level, series, day, measure) rows."""
    daily = dedup_daily(counts)
    rolled = (daily.rollup("day", "country", "region_name", "area_id")
              .agg(*[F.sum(m).alias(m) for m in MEASURES],
                   F.grouping_id().alias("gid"))
              .where(F.col("day").isNotNull() & F.col("country").isNotNull()))
    # grouping ids: 0 = area, 1 = region, 3 = nation (bits mark rolled-up columns from the right)
    level = (F.when(F.col("gid") == 0, F.lit("area")).when(F.col("gid") == 1, F.lit("region"))
             .when(F.col("gid") == 3, F.lit("nation")))
    sid = (F.when(F.col("gid") == 0, F.col("area_id").cast("string"))
           .when(F.col("gid") == 1, F.col("region_name")).otherwise(F.col("country")))
    wide = rolled.where(F.col("gid").isin(0, 1, 3)).select(level.alias("level"), sid.alias("series_id"), "day",
                                                            *MEASURES)
    return wide.select("level", "series_id", "day", F.expr(
        "stack(3, 'total_cases', total_cases, 'deaths', deaths, 'hospitalized', hospitalized) AS (measure, value)"))


def daily_change(series: DataFrame, by: str = "area_id", order: str = "day", value: str = "total_cases"
                 ) -> DataFrame:
    """Day-over-day percentage change and difference; first rows and zero previous values dropped."""
    prev = F.lag(value).over(Window.partitionBy(by).orderBy(order))
    out = series.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("_prev") != 0))
    return out.select(by, order, value, (F.col(value) - F.col("_prev")).alias("diff"),
                      (F.lit(100.0) * (F.col(value) / F.col("_prev") - 1)).alias("pct_change"))


def expanding_prefixes(series: DataFrame, by: list[str], order: str = "day", value: str = "total_cases",
                       min_len: int = 20) -> DataFrame:
    """Each prefix of length ``min_len`` … n of each series, stamped with its last day."""
    w = Window.partitionBy(*by).orderBy(order)
    grown = (series.withColumn("m", F.row_number().over(w).cast("int"))
             .withColumn("values", F.collect_list(value).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return grown.where(F.col("m") >= min_len).select(*by, F.col(order).alias("end_day"), "m", "values")


# ---------------------------------------------------------------- curves as column expressions

def logistic_expr(M, beta, alpha, c, t):
    return M / (F.lit(1.0) + F.exp(-beta * (t - alpha))) + c


def exponential_expr(M, beta, t):
    return M * F.exp(beta * t)


def evaluate_curves(params: DataFrame, extra_days: int = 30) -> DataFrame:
    """Curve values for t = 0 … n − 1 + extra_days for params (area_id, n, M, beta, alpha, c)."""
    days = params.withColumn("t", F.explode(F.sequence(F.lit(0), F.col("n") - 1 + F.lit(extra_days))))
    t = F.col("t").cast("double")
    logistic = days.select("area_id", F.lit("logistic").alias("kind"), F.col("t").cast("int").alias("t"),
                           logistic_expr(F.col("M"), F.col("beta"), F.col("alpha"), F.col("c"), t).alias("value"))
    expo = days.select("area_id", F.lit("exponential").alias("kind"), F.col("t").cast("int").alias("t"),
                       exponential_expr(F.col("M"), F.col("beta"), t).alias("value"))
    return logistic.unionByName(expo)


def fit_quality(series: DataFrame, params: DataFrame, by: str = "area_id") -> DataFrame:
    """MSLE and R² of each series' logistic curve; areas with fewer than two rows are left out."""
    joined = series.join(params.select(by, "M", "beta", "alpha", "c"), by)
    f = logistic_expr(F.col("M"), F.col("beta"), F.col("alpha"), F.col("c"), F.col("t").cast("double"))
    y = F.col("total_cases").cast("double")
    scored = joined.withColumn("f", f).withColumn("y", y)
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg(F.pow(F.log1p("y") - F.log1p("f"), 2)).alias("msle"),
        F.sum(F.pow(F.col("y") - F.col("f"), 2)).alias("sse"),
        F.var_pop("y").alias("vp"))
    r2 = F.when(F.col("vp") > 0, F.lit(1.0) - F.col("sse") / (F.col("vp") * F.col("n")))
    return agg.where(F.col("n") >= 2).select(by, "n", "msle", r2.alias("r2"))


def doubling_days_expr(M, beta, alpha, c, T, horizon: int = 1000):
    """Smallest d in 0 … horizon − 1 with floor(f(T + d) / f(T)) = 2, else null."""
    f_T = logistic_expr(M, beta, alpha, c, T)
    return F.array_min(F.filter(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda d: F.floor(
        logistic_expr(M, beta, alpha, c, T + d.cast("double")) / f_T) == 2))


# ---------------------------------------------------------------- fitting

def logistic_np(p: np.ndarray, t: np.ndarray) -> np.ndarray:
    """f(t) for parameter rows p = (M, beta, alpha, c)."""
    M, b, a, c = (p[..., i:i + 1] for i in range(4))
    return M / (1.0 + np.exp(np.clip(-b * (t - a), -700, 700))) + c


def fit_logistic(t: np.ndarray, y: np.ndarray, seed: int, n_random: int = 100, warm: np.ndarray | None = None,
                 iters: int = 60, polish_iters: int = 200) -> tuple[np.ndarray, float]:
    """Bounded four-parameter logistic fit minimising mean squared log error (see ``fit_logistics``)."""
    warm = warm if warm is not None and np.all(np.isfinite(warm)) else None
    P, cost = fit_logistics(t, np.asarray(y)[None], [seed], n_random, None if warm is None else np.asarray(warm)[None], iters, polish_iters)
    return P[0], float(cost[0])


def fit_logistics(t: np.ndarray, Y: np.ndarray, seeds: list[int], n_random: int = 100, warm: np.ndarray | None = None,
                  iters: int = 60, polish_iters: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Bounded logistic fits of several series of the same length, one per row of ``Y``, and their log errors.

    Bounds: M in [1, 10·max y], beta in [0, 5], alpha in [0, 1000], c in [0, 100]. Starts are
    ``n_random`` seeded uniform draws within the bounds, a small grid around the data's scale
    and the optional ``warm`` parameters; each is refined by Levenberg–Marquardt, the three
    best are polished further, and the one with the lowest log error wins.
    """
    t, Y = np.asarray(t, dtype=np.float64), np.asarray(Y, dtype=np.float64)
    ly = np.log1p(Y)
    ymax = np.maximum(Y.max(axis=1), 1e-9)
    lo = np.tile([1.0, 0.0, 0.0, 0.0], (len(Y), 1))
    hi = np.stack([np.maximum(10.0 * ymax, 1.0), *(np.full(len(Y), v) for v in (5.0, 1000.0, 100.0))], axis=1)
    scales = ((1.05, 2.0), (0.1,), (0.7, 1.5)) if warm is not None else ((1.05, 1.5, 3.0), (0.05, 0.15), (0.5, 1.0, 2.0))
    grid = [[m, b, a * max(len(t), 1), 0.0] for m in scales[0] for b in scales[1] for a in scales[2]]
    starts = [np.stack([np.random.default_rng(seed).uniform(*bounds, size=(n_random, 4)) for seed, *bounds in zip(seeds, lo, hi)]),
              np.array(grid) * np.stack([ymax, *[np.ones(len(Y))] * 3], axis=1)[:, None]]
    if warm is not None:
        starts.append(np.asarray(warm, dtype=np.float64)[:, None])
    lo, hi = lo[:, None], hi[:, None]
    P = np.clip(np.concatenate(starts, axis=1), lo, hi)
    P, cost, lam = _levenberg_marquardt(P, t, ly, lo, hi, np.full(P.shape[:2], 1e-2), iters)
    # second phase: polish the three best starts until they stop improving
    top = np.argsort(cost, axis=1)[:, :3]
    P, cost, _ = _levenberg_marquardt(np.take_along_axis(P, top[..., None], 1), t, ly, lo, hi, np.take_along_axis(lam, top, 1),
                                      polish_iters, patience=6)
    best = np.nanargmin(cost, axis=1)
    every = np.arange(len(Y))
    return P[every, best], cost[every, best]


def _log_residuals(P, t, ly):
    """The logistic part, 1 + f and the log residuals of every start."""
    with np.errstate(over="ignore"):
        s = 1.0 / (1.0 + np.exp(P[..., 1:2] * (P[..., 2:3] - t)))
    f1 = P[..., 0:1] * s
    f1 += P[..., 3:4] + 1.0
    return s, f1, np.log(f1) - ly[:, None]


def _steps(A, g, lam):
    diag = np.einsum("...kk->...k", A)
    damp = A + lam[..., None, None] * (diag[..., None] * np.eye(4) + 1e-12 * np.eye(4))
    try:
        return np.linalg.solve(damp, -g[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(A) > 1:  # only the series with a singular matrix takes plain gradient steps
            return np.concatenate([_steps(A[i:i + 1], g[i:i + 1], lam[i:i + 1]) for i in range(len(A))])
        return -g / (np.maximum(diag, 1e-12) * (1 + lam[..., None]))


def _levenberg_marquardt(P, t, ly, lo, hi, lam, iters, patience: int = 3):
    """Projected Levenberg–Marquardt steps on the log residuals for every start of every series at once.

    A series ends when none of its starts has gained for ``patience`` steps.
    """
    ends = P.copy(), np.empty(P.shape[:2]), lam.copy()
    left, stall = np.arange(len(P)), np.zeros(len(P), dtype=int)
    s, f1, r = _log_residuals(P, t, ly)
    cost = np.einsum("bsn,bsn->bs", r, r) / len(t)
    for _ in range(iters):
        M, b, late = P[..., 0:1], P[..., 1:2], t - P[..., 2:3]
        slope = M * s * (1.0 - s) / f1
        J = [s / f1, slope * late, -slope * b, 1.0 / f1]
        A, g = np.empty((*cost.shape, 4, 4)), np.empty((*cost.shape, 4))
        for i in range(4):
            g[..., i] = np.einsum("bsn,bsn->bs", J[i], r)
            for j in range(i + 1):
                A[..., i, j] = A[..., j, i] = np.einsum("bsn,bsn->bs", J[i], J[j])
        step = np.nan_to_num(_steps(A, g, lam), nan=0.0, posinf=0.0, neginf=0.0)
        trial = np.clip(P + step, lo, hi)
        new = _log_residuals(trial, t, ly)
        new_cost = np.einsum("bsn,bsn->bs", new[2], new[2]) / len(t)
        better = new_cost < cost
        gain = np.max(np.where(better, (cost - new_cost) / np.maximum(cost, 1e-300), 0.0), axis=1)
        P[better], cost[better] = trial[better], new_cost[better]
        for old, found in zip((s, f1, r), new):
            old[better] = found[better]
        lam = np.clip(np.where(better, lam / 3.0, lam * 4.0), 1e-12, 1e12)
        stall = np.where(gain < 1e-10, stall + 1, 0)
        ended = stall >= patience
        if ended.any():
            for end, now in zip(ends, (P, cost, lam)):
                end[left[ended]] = now[ended]
            left, stall, P, cost, lam, s, f1, r, ly, lo, hi = (v[~ended] for v in (left, stall, P, cost, lam, s, f1, r, ly, lo, hi))
            if not len(left):
                break
    for end, now in zip(ends, (P, cost, lam)):
        end[left] = now
    return ends


def r_squared(p: np.ndarray, t: np.ndarray, y: np.ndarray) -> float | None:
    f = logistic_np(p.reshape(1, 4), t)[0]
    sst = float(np.sum((y - y.mean()) ** 2))
    if sst == 0:
        return None
    return 1.0 - float(np.sum((y - f) ** 2)) / sst


def doubling_days_np(p: np.ndarray, T: float, horizon: int = 1000) -> int | None:
    d = np.arange(horizon, dtype=np.float64)
    f = logistic_np(p.reshape(1, 4), T + d)[0]
    ratio = np.floor(f / f[0])
    hit = np.nonzero(ratio == 2)[0]
    return int(hit[0]) if len(hit) else None


def seed_for(*parts) -> int:
    """A stable seed from a series key and prefix length (same input, same starts)."""
    h = hashlib.md5("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()
    return int(h[:8], 16)


FIT_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType()), T.StructField("M", T.DoubleType()),
    T.StructField("beta", T.DoubleType()), T.StructField("alpha", T.DoubleType()),
    T.StructField("c", T.DoubleType()), T.StructField("msle", T.DoubleType()), T.StructField("r2", T.DoubleType()),
])


def fit_series(series: DataFrame, min_len: int = 20, n_random: int = 100) -> DataFrame:
    """One bounded logistic fit per area over its whole series (areas with ≥ ``min_len`` rows).

    Each area's series becomes one row (its points, bounded by the number of days); rows are
    spread over all cores and fitted in ``mapInPandas``.
    """
    rows = (series.groupBy("area_id")
            .agg(F.sort_array(F.collect_list(F.struct("t", F.col("total_cases").cast("double").alias("y"))))
                 .alias("pts"))
            .where(F.size("pts") >= min_len))

    def fit(batches):
        for pdf in batches:
            out = []
            for area, pts in zip(pdf["area_id"], pdf["pts"]):
                t = np.array([p["t"] for p in pts], dtype=np.float64)
                y = np.array([p["y"] for p in pts], dtype=np.float64)
                p, msle = fit_logistic(t, y, seed_for("area", int(area), len(t)), n_random=n_random)
                out.append({"area_id": int(area), "M": p[0], "beta": p[1], "alpha": p[2], "c": p[3],
                            "msle": msle, "r2": r_squared(p, t, y)})
            yield pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())

    ship_package(series.sparkSession)
    return spread(rows).mapInPandas(fit, FIT_SCHEMA)


TRACK_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("series_id", T.StringType()),
    T.StructField("end_day", T.DateType()), T.StructField("m", T.IntegerType()),
    T.StructField("peak", T.DoubleType()), T.StructField("growth", T.DoubleType()),
    T.StructField("days_to_inflection", T.DoubleType()), T.StructField("c", T.DoubleType()),
    T.StructField("msle", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("doubling_days", T.IntegerType()),
])


def track_growth(series: DataFrame, min_len: int = 20, n_random: int = 6, done: DataFrame | None = None
                 ) -> DataFrame:
    """Refit the logistic curve on every expanding prefix of every (level, series_id) series.

    ``series`` has level, series_id, day and value in any order, leading zeros already
    dropped. ``done`` (level, series_id, m, peak, growth, days_to_inflection, c) lists prefixes
    already fitted: they are skipped and the last one warm-starts the next.
    """
    keyed = series.select("level", "series_id", "day", F.col("value").cast("double").alias("value"))
    if done is not None:
        last = (done.groupBy("level", "series_id")
                .agg(F.max(F.struct("m", "peak", "growth", "days_to_inflection", "c")).alias("d"))
                .select("level", "series_id", F.col("d.m").alias("done_m"), F.col("d.peak").alias("w_M"),
                        F.col("d.growth").alias("w_b"), (F.col("d.days_to_inflection") + F.col("d.m")).alias("w_a"),
                        F.col("d.c").alias("w_c")))
        keyed = keyed.join(last, ["level", "series_id"], "left")
    else:
        keyed = keyed.select("*", *[F.lit(None).cast(tp).alias(n) for n, tp in
                                    [("done_m", "int"), ("w_M", "double"), ("w_b", "double"), ("w_a", "double"),
                                     ("w_c", "double")]])

    rows = (keyed.groupBy("level", "series_id", "done_m", "w_M", "w_b", "w_a", "w_c")
            .agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("pts")))

    def track_together(several: list[dict]) -> list[dict]:
        """The fits of several series, prefix length by prefix length."""
        values = [np.array([p["value"] for p in r["pts"]], dtype=np.float64) for r in several]
        first = [max(min_len, 0 if pd.isna(r["done_m"]) else int(r["done_m"]) + 1) for r in several]
        warm = np.array([[r["w_M"], r["w_b"], r["w_a"], r["w_c"]] for r in several], dtype=np.float64)
        out = []
        for m in range(min(first), max(map(len, values)) + 1):
            t = np.arange(m, dtype=np.float64)
            fitted = np.array([a <= m <= len(v) for a, v in zip(first, values)])
            known = np.isfinite(warm).all(axis=1)
            for now, warmed in ((np.nonzero(fitted & known)[0], True), (np.nonzero(fitted & ~known)[0], False)):
                if not len(now):
                    continue
                # every tenth prefix (and the first) also searches widely, so the warm chain can
                # leave a poor basin found early in the series
                wide = not warmed or (m - min_len) % 10 == 0
                seeds = [seed_for(several[i]["level"], several[i]["series_id"], m) for i in now]
                found, errors = fit_logistics(t, np.stack([values[i][:m] for i in now]), seeds, 100 if wide else n_random,
                                              warm[now] if warmed else None, iters=30, polish_iters=30)
                warm[now] = found
                for i, p, msle in zip(now, found, errors):
                    out.append({"level": several[i]["level"], "series_id": several[i]["series_id"], "end_day": several[i]["pts"][m - 1]["day"],
                                "m": m, "peak": p[0], "growth": p[1], "days_to_inflection": p[2] - m, "c": p[3], "msle": msle,
                                "r2": r_squared(p, t, values[i][:m]), "doubling_days": doubling_days_np(p, m - 1)})
        return out

    def track(batches):
        for pdf in batches:
            for start in range(0, len(pdf), TOGETHER):
                yield pd.DataFrame(track_together(pdf.iloc[start:start + TOGETHER].to_dict("records")), columns=TRACK_SCHEMA.fieldNames())

    ship_package(series.sparkSession)
    return spread(rows).mapInPandas(track, TRACK_SCHEMA)


def param_changes(tracking: DataFrame) -> DataFrame:
    """Day-over-day change of peak and growth (percent) and of days to inflection (difference)."""
    w = Window.partitionBy("level", "series_id").orderBy("end_day")
    out = tracking.select(
        "level", "series_id", "end_day",
        (F.lit(100.0) * (F.try_divide(F.col("peak"), F.lag("peak").over(w)) - F.lit(1.0))).alias("peak_change_pct"),
        (F.lit(100.0) * (F.try_divide(F.col("growth"), F.lag("growth").over(w)) - F.lit(1.0)))
        .alias("growth_change_pct"),
        (F.col("days_to_inflection") - F.lag("days_to_inflection").over(w)).alias("inflection_diff"))
    return out.dropna(subset=["peak_change_pct", "growth_change_pct", "inflection_diff"])
