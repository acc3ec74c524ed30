"""Main axes of the vectors of many groups at once.

Each task sums up its rows of every group as their number, mean and squared deviations. Two such
sums can be merged, so all groups' covariance matrices come from one pass over the vectors, and
no group is ever held in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

#: Tasks' sums are merged in so many parts of a group before these are merged.
PARTS = 64


def merged(states: list[tuple]) -> tuple:
    """The number, mean and squared deviations (a matrix) of several sets of vectors together."""
    n, mean, spread = states[0]
    for m, other, more in states[1:]:
        step = other - mean
        spread = spread + more + np.outer(step, step) * (n * m / (n + m))
        mean = mean + step * (m / (n + m))
        n += m
    return n, mean, spread


def _rows(states: dict) -> pd.DataFrame:
    return pd.DataFrame([(key, part, n, mean, spread.ravel()) for (key, part), (n, mean, spread) in states.items()],
                        columns=["key", "part", "n", "mean", "spread"])


def _states(frame: pd.DataFrame) -> list[tuple]:
    return [(n, np.asarray(m), np.asarray(s).reshape(len(m), -1)) for n, m, s in zip(frame["n"], frame["mean"], frame["spread"])]


def group_axes(rows: DataFrame, by: str, vector: str = "vector") -> DataFrame:
    """``key`` (the value of ``by``), ``mean`` and the two main axes ``first`` and ``second`` of each group's vectors.

    Vectors of a group have the same length, 2 at least.
    """
    ship_package(rows.sparkSession)
    kind = rows.schema[by].dataType.simpleString()
    schema = f"key {kind}, part int, n long, mean array<double>, spread array<double>"

    def sum_up(frames):
        from pyspark import TaskContext

        states, part = {}, TaskContext.get().partitionId() % PARTS
        for frame in frames:
            for key, group in frame.groupby("key", dropna=False)["vector"]:
                values = np.stack(group.to_numpy())
                mean = values.mean(0)
                found = (len(values), mean, (values - mean).T @ (values - mean))
                key = None if pd.isna(key) else key, part
                states[key] = merged([states[key], found]) if key in states else found
        yield _rows(states)

    def merge(frame):
        return _rows({(frame["key"].iloc[0], frame["part"].iloc[0]): merged(_states(frame))})

    def solve(frame):
        _, mean, spread = merged(_states(frame))
        axes = np.linalg.eigh(spread)[1]
        return pd.DataFrame({"key": frame["key"].iloc[:1], "mean": [mean], "first": [axes[:, -1]], "second": [axes[:, -2]]})

    partial = rows.select(F.col(by).alias("key"), F.col(vector).alias("vector")).mapInPandas(sum_up, schema)
    return partial.groupBy("key", "part").applyInPandas(merge, schema).groupBy("key").applyInPandas(
        solve, f"key {kind}, mean array<double>, first array<double>, second array<double>")


def project_groups(rows: DataFrame, by: str, vector: str = "vector") -> DataFrame:
    """``rows`` with ``x`` and ``y``, each vector's place on the two main axes of its group, instead of the vector."""
    axes = group_axes(rows, by, vector)

    def place(axis: str):
        centred = F.zip_with(vector, "mean", lambda v, m: v - m)
        return F.aggregate(F.zip_with(centred, axis, lambda v, a: v * a), F.lit(0.0), lambda total, v: total + v)

    others = [c for c in rows.columns if c != vector]
    return rows.join(axes, F.col(by).eqNullSafe(F.col("key"))).select(*others, place("first").alias("x"), place("second").alias("y"))
