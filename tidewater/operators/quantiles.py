"""Exact quantiles of many columns and groups together, in a few passes over the rows.

The first pass sketches each column's distribution in each group. A sketch gives values close to
evenly spaced ranks, with a bounded error, so two of them enclose each wanted rank. The next pass
counts what lies below and collects what lies between, which is a small part of the group, and
picks the wanted values from it. Only if too much lies between is it sketched again. The number of
passes depends on the largest group's size alone: two up to about a million values, and one more
for every factor of a few hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

#: Values of one group that are collected to pick from at most.
PICKED = 10_000
#: Evenly spaced ranks that a sketch is asked for, and its accuracy: ranks are right within 1 / ACCURACY of all.
CELLS, ACCURACY = 1024, 10_000
#: Brackets of wanted ranks that are sent to all tasks at most; more are joined by a shuffle.
SENT_BRACKETS = 100_000


def _sketch(x: Column) -> Column:
    """Values near all evenly spaced ranks of ``x``, for groups that are too large to collect."""
    return F.when(F.count(x) > PICKED, F.percentile_approx(x, [i / CELLS for i in range(CELLS + 1)], ACCURACY))


def _bracket(wanted: Column, upper: bool) -> Column:
    """The nearest value of ``grid`` on one side of the 0-based rank ``wanted`` among the ``inner`` values, or the bound so far."""
    slack = 2.0 / ACCURACY
    share = (wanted + (2 if upper else -1)) / F.col("inner") + (slack if upper else -slack)
    cell = (F.ceil if upper else F.floor)(share * CELLS).cast("int")
    inside = (cell < CELLS) if upper else (cell > 0)
    return F.when(F.col("grid").isNotNull() & inside, F.get("grid", cell)).otherwise(F.col("hi" if upper else "lo"))


def _narrowed(state: DataFrame) -> DataFrame:
    """Brackets around the wanted ranks ``k0`` and ``k1``, and how many values may lie ``between``."""
    below = F.col("less") + F.col("at_lo")
    first, last = F.col("k0") - below, F.col("k1") - below
    lo = F.when(first < 0, F.col("lo")).when(first >= F.col("inner"), F.col("hi")).otherwise(_bracket(first, upper=False))
    hi = F.when(last < 0, F.col("lo")).when(last >= F.col("inner"), F.col("hi")).otherwise(_bracket(last, upper=True))
    cells = (last - first) / F.col("inner") + 5.0 / CELLS + 6.0 / ACCURACY
    between = F.when(F.col("grid").isNull() | (lo == hi), F.least("inner", F.lit(PICKED))).otherwise(F.col("inner") * cells)
    return state.select("series", "prob", "n", "k0", "k1", lo.alias("lo"), hi.alias("hi"), between.alias("between"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation between closest ranks, for each of ``columns`` in each group of ``by``.

    Returns the ``by`` columns, ``column``, ``prob``, ``n`` (values that are neither null nor NaN)
    and ``value``. Columns without a value in a group have no row; null is a group of its own.
    ``df`` is read once in each pass, so pass a stored table if it is costly to compute.
    """
    by = by or []
    measured = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns))
    values = df.select(*by, F.inline(measured)).where(F.col("x").isNotNull() & ~F.isnan("x")).select(
        F.struct(*by, "column").alias("series"), "x")

    whole = values.groupBy("series").agg(F.count("x").alias("n"), _sketch(F.col("x")).alias("grid"))
    position = (F.col("n") - 1) * F.col("prob")
    state = whole.withColumn("prob", F.explode(F.array(*map(F.lit, map(float, probs))))).select(
        "series", "prob", "n", F.floor(position).alias("k0"), F.ceil(position).alias("k1"), "grid",
        F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"), F.lit(0).alias("less"), F.lit(0).alias("at_lo"),
        F.col("n").alias("inner"))
    between = F.when((F.col("x") > F.col("lo")) & (F.col("x") < F.col("hi")), F.col("x"))
    counts = [F.count_if(F.col("x") < F.col("lo")).alias("less"), F.count_if(F.col("x") == F.col("lo")).alias("at_lo")]
    while True:
        state = materialize(_narrowed(state))
        size = state.agg(F.count("*").alias("rows"), F.max("between").alias("most")).first()
        joined = values.join(F.broadcast(state) if size.rows <= SENT_BRACKETS else state, "series").where(F.col("x") <= F.col("hi"))
        grouped = joined.groupBy("series", "prob", "n", "k0", "k1", "lo", "hi")
        if (size.most or 0) <= PICKED:
            break
        state = grouped.agg(*counts, F.count(between).alias("inner"), _sketch(between).alias("grid"))
    found = grouped.agg(*counts, F.sort_array(F.collect_list(between)).alias("picked"))

    def at(rank: str) -> Column:
        place = F.col(rank) - F.col("less") - F.col("at_lo")
        return F.when(place < 0, F.col("lo")).otherwise(F.coalesce(F.get("picked", place.cast("int")), F.col("hi")))

    low, high = at("k0"), at("k1")
    share = (F.col("n") - 1) * F.col("prob") - F.col("k0")
    value = F.when(low == high, low).otherwise(low + (high - low) * share)
    return found.select("series.*", "prob", "n", value.alias("value"))


def quantile_columns(quantiles: DataFrame, by: list[str], names: dict[str, tuple[str, float]]) -> DataFrame:
    """One row for each group of ``by`` from ``exact_quantiles``; ``names`` gives each new column its (column, prob)."""
    return quantiles.groupBy(*by).agg(*(
        F.max(F.when((F.col("column") == column) & (F.col("prob") == prob), F.col("value"))).alias(name)
        for name, (column, prob) in names.items()))
