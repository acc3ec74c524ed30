"""Table profiling: value counts, summaries, histograms, cardinality, type narrowing, codes.

Whole-column statistics are single aggregations, and exact percentiles come from a few passes
over all columns together, so no task or driver ever holds a whole column.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.quantiles import exact_quantiles, quantile_columns


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, value), a missing value being its own group."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)"))
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``column``, ``value`` (cast to ``kind``) and ``n``, its number of rows, for every different value of all columns; null is one."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in columns))
    return df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Per column: null count and distinct count, null counting as one value when present."""
    found = distinct_values(df, df.columns, "string").groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"), F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")  # an empty table has no values
    return names.join(found, "column", "left").select("column", F.coalesce("n_null", F.lit(0)).alias("n_null"),
                                                      F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))


def approx_column_profile(df: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Per column: exact rows and nulls, approximate distinct count (HyperLogLog++).

    Columns whose estimate is small are recounted exactly; with few distinct values the
    exact count is cheap, because partial aggregation reduces each task to those values.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.approx_count_distinct(F.col(c), rsd).alias(f"{c}__ad")]
    stats = df.agg(*aggs).first()
    small = [c for c in cols if stats[f"{c}__ad"] <= exact_below]
    exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first() if small else {}
    rows = [(c, stats["__rows"], stats[f"{c}__null"], exact[c] if c in small else stats[f"{c}__ad"]) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column string, n_rows bigint, n_null bigint, approx_distinct bigint")


def _rint2(c: Column) -> Column:
    """Round to two decimals, halves to even on the binary value (as NumPy does)."""
    return F.rint(c * 100) / 100


def exact_percentiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Percentiles with linear interpolation between closest ranks (as NumPy and Spark's percentile)."""
    found = {r["prob"]: r["value"] for r in exact_quantiles(df, [col], probs).collect()}
    return [found.get(float(p)) for p in probs]


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: mean, sample std, median, min and max, each rounded to two decimals (half to even)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    stats = df.agg(*aggs).first()
    medians = {r["column"]: r["value"] for r in exact_quantiles(df, columns, [0.5]).collect()}
    rows = []
    for c in columns:
        vals = [stats[f"{c}__mean"], stats[f"{c}__std"], medians.get(c), stats[f"{c}__min"], stats[f"{c}__max"]]
        rows.append((c, *[None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in vals]))
    spark = df.sparkSession
    out = spark.createDataFrame(rows, "column string, mean double, std double, median double, min double, max double")
    return out.select("column", *[_rint2(F.col(c)).alias(c) for c in ["mean", "std", "median", "min", "max"]])


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over [min, max]; the maximum falls in the last bin; empty bins kept."""
    x = F.col(col)
    vals = df.where(x.isNotNull())
    st = vals.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if st["lo"] is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double")
                               .alias("upper"), F.lit(0).cast("long").alias("n"))
    lo, hi = float(st["lo"]), float(st["hi"])
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def category_histograms(df: DataFrame, categories: list[str], measures: list[str], bins: int = 20) -> DataFrame:
    """For each value of each category column, equal-width histograms of its rows' measures.

    A null category is a value of its own; empty bins are kept. Equal values are counted
    before they meet their category's range, so a frequent category is no hot key.
    """
    picks = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in categories])
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    long = df.select(picks.alias("picks"), F.inline(values)).where("v IS NOT NULL").select("measure", "v", F.inline("picks"))
    counted = long.groupBy("column", "category", "measure", "v").agg(F.count("*").alias("n"))
    group = Window.partitionBy("column", "category", "measure")
    ranged = counted.withColumn("lo", F.min("v").over(group)).withColumn("hi", F.max("v").over(group))
    place = F.floor(F.try_divide(bins * (F.col("v") - F.col("lo")), F.col("hi") - F.col("lo"))) + 1
    binned = ranged.groupBy("column", "category", "measure", "lo", "hi", F.least(F.coalesce(place, F.lit(1)), F.lit(bins)).cast("int").alias("bin")) \
        .agg(F.sum("n").alias("n"))
    full = binned.groupBy("column", "category", "measure", "lo", "hi").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("found"))
    edge = lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / bins
    return full.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).select(
        "column", "category", "measure", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce(F.try_element_at("found", "bin"), F.lit(0)).cast("long").alias("n"))


def range_filter(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows inside every inclusive range; a null fails."""
    cond = F.lit(True)
    for c, (lo, hi) in ranges.items():
        cond = cond & F.col(c).between(lo, hi)
    return df.where(cond)


def first_seen_codes(df: DataFrame, columns: list[str], order: str) -> DataFrame:
    """Per column, codes 0 … k−1 for its values (null included) in order of first appearance."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.select(order, F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)"))
    firsts = long.groupBy("column", "value").agg(F.min(order).alias("first_card_id"))
    w = Window.partitionBy("column").orderBy("first_card_id")
    return firsts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"),
                         "first_card_id")


INT_TYPES = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647)]


def narrow_types(df: DataFrame, columns: list[str], max_loss: float = 0.001, avg_loss: float = 0.001
                 ) -> DataFrame:
    """The narrowest type per column that keeps nulls, distinct values and every value within the limits.

    Candidates in order: tinyint, smallint, int (only without nulls; values rounded half to
    even, none outside the range), then float. All are judged on the columns' distinct values.
    """
    x, n = F.col("value"), F.col("n")
    rounded, single = F.rint(x), x.cast("float").cast("double")

    def losses(kept: Column, name: str) -> list[Column]:
        loss = F.abs(kept - x)
        return [F.max(loss).alias(f"{name}_max"), (F.sum(loss * n) / F.sum(F.when(loss.isNotNull(), n))).alias(f"{name}_mean"),
                F.count_distinct(kept).alias(f"{name}_distinct")]

    found = distinct_values(df, columns, "double").groupBy("column").agg(
        F.count_if(x.isNull()).alias("nulls"), F.count(x).alias("distinct"), F.min(rounded).alias("low"), F.max(rounded).alias("high"),
        *losses(rounded, "whole"), *losses(single, "float"))
    stats, rows = {r["column"]: r for r in found.collect()}, []
    for c in columns:
        st, chosen = stats.get(c), ("double", 0.0, 0.0)
        candidates = [("float", "float")]
        if st is None or not st["nulls"]:
            candidates = [(t, "whole") for t, lo, hi in INT_TYPES if st is None or not st["distinct"] or lo <= st["low"] and st["high"] <= hi] + candidates
        for name, how in candidates:
            worst, mean = ((st and st[f"{how}_{k}"]) or 0.0 for k in ("max", "mean"))
            if worst <= max_loss and mean <= avg_loss and (st is None or st[f"{how}_distinct"] == st["distinct"]):
                chosen = (name, float(worst), float(mean))
                break
        rows.append((c, *chosen))
    return df.sparkSession.createDataFrame(rows, "column string, chosen string, max_loss double, mean_loss double")


def quantile_box(df: DataFrame, cols: list[str], lo: float = 0.05, hi: float = 0.95, by: list[str] | None = None) -> DataFrame:
    """Rows inside the inclusive [lo, hi] percentile band of every column, in their group of ``by`` if given.

    Bands come from the untrimmed rows, all of them together.
    """
    found = exact_quantiles(df, cols, [lo, hi], by)
    if not by:
        band = {(r["column"], r["prob"]): r["value"] for r in found.collect()}
        return df.where(reduce(and_, (F.col(c).between(band.get((c, lo)), band.get((c, hi))) for c in cols)))
    names = {f"_{side}{i}": (c, p) for i, c in enumerate(cols) for side, p in (("lo", lo), ("hi", hi))}
    bands = quantile_columns(found, by, names).select(*(F.col(c).alias(f"_by{i}") for i, c in enumerate(by)), *names)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)))
    inside = reduce(and_, (F.col(c).between(F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i, c in enumerate(cols)))
    return df.join(bands, same).where(inside).select(*df.columns)


def page_of(df: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """Rows at positions (page − 1)·size + 1 … page·size of an ordering, with their position.

    A top-(page·size) selection (each task keeps its best rows) replaces a full sort.
    """
    top = df.orderBy(*order).limit(page * size)
    w = Window.orderBy(*order)
    return top.withColumn("pos", F.row_number().over(w).cast("long")).where(F.col("pos") > (page - 1) * size)
