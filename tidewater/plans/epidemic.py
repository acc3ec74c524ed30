"""Epidemic jobs: clean daily counts, roll them up by level, and track logistic growth fits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import growth
from tidewater.plans.stages import read_marker, write_marker
from tidewater.session import materialize, shared_dir
from tidewater.sources.tables import Tables


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    return growth.daily_series(Tables(spark, root).daily_counts)


def series_by_level(spark: SparkSession, root: str) -> DataFrame:
    return growth.series_by_level(Tables(spark, root).daily_counts)


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    return growth.daily_change(daily_series(spark, root))


def expanding_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return growth.expanding_prefixes(daily_series(spark, root), ["area_id"])


def growth_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """One bounded logistic fit per area over its whole cleaned series."""
    return growth.fit_series(daily_series(spark, root))


def level_case_series(counts: DataFrame) -> DataFrame:
    """Total cases of every level series from its first day above zero."""
    cases = growth.series_by_level(counts).where(F.col("measure") == "total_cases")
    w = Window.partitionBy("level", "series_id")
    return (cases.withColumn("_first", F.min(F.when(F.col("value") > 0, F.col("day"))).over(w))
            .where(F.col("day") >= F.col("_first")).drop("_first", "measure"))


def growth_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Logistic refit on every expanding prefix of every level series."""
    return growth.track_growth(level_case_series(Tables(spark, root).daily_counts))


def growth_param_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day changes of the tracked parameters."""
    return growth.param_changes(materialize(growth_tracking(spark, root)))


def update_growth_history(spark: SparkSession, root: str, history_root: str) -> DataFrame:
    """Append fits for prefixes not yet in the parameter history table and return the whole history.

    The history is a set of Parquet parts; each run writes one new part holding only the
    prefixes that appeared since the last run, warm-started from the last stored fit.
    """
    marker = read_marker(spark, history_root, "growth-history")
    parts = marker["parts"] if marker else []
    done = spark.read.parquet(*parts) if parts else None
    new = growth.track_growth(level_case_series(Tables(spark, root).daily_counts), done=done)
    part = f"{history_root.rstrip('/')}/growth-history/part-{len(parts):05d}-{uuid.uuid4().hex[:8]}"
    new.write.parquet(part)
    parts = parts + [part]
    write_marker(spark, history_root, "growth-history", {"parts": parts})
    return spark.read.parquet(*parts)


def growth_history_dir(spark: SparkSession, name: str = "growth-history-store") -> str:
    return f"{shared_dir(spark).rstrip('/')}/{name}"
