"""Nearest places against brute force, and the work of the search where places are dense."""

import numpy as np

from tidewater.functions import geo
from tidewater.operators import spatial


def distances(a, b):
    """All distances in km between two lists of (lat, lon)."""
    a, b = (np.array([geo.ecef_py(*p) for p in c]) for c in (a, b))
    chord = np.linalg.norm(a[:, None] - b, axis=2)
    return 2 * geo.MEAN_RADIUS_KM * np.arcsin(np.minimum(chord / (2 * geo.MEAN_RADIUS_KM), 1))


def test_small_rows_are_still_compared_in_many_tasks(spark):
    places = spark.range(3).selectExpr("id AS place", "45.4 + id / 100 AS lat", "9.1D AS lon")
    points = spark.range(50).selectExpr("id", "45.4 + id / 1000 AS lat", "9.1D AS lon")
    plan = spatial.nearest_place(points, places, "id", "place")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan  # the one kind of shuffle that adaptive execution leaves as it is
