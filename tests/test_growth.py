"""Curve fitting recovers planted parameters; doubling time follows its definition."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import growth


def test_fit_recovers_planted_curve():
    t = np.arange(120.0)
    y = np.round(5000 / (1 + np.exp(-0.08 * (t - 70))) + 3)
    p, msle = growth.fit_logistic(t, y, seed=1)
    assert msle < 1e-4
    assert abs(p[0] - 5000) / 5000 < 0.02 and abs(p[1] - 0.08) < 0.005 and abs(p[2] - 70) < 1


def test_doubling_time_examples(spark):
    df = spark.createDataFrame([(10.0,), (40.0,)], "T double")
    expr = growth.doubling_days_expr(F.lit(1000.0), F.lit(0.2), F.lit(30.0), F.lit(0.0), F.col("T"))
    assert [r.d for r in df.select(expr.alias("d")).collect()] == [4, None]
    assert growth.doubling_days_np(np.array([1000.0, 0.2, 30.0, 0.0]), 10.0) == 4


def test_daily_change_example(spark):
    df = spark.createDataFrame([(1, 1, 100), (1, 2, 110), (1, 3, 99)], "area_id int, day int, total_cases long")
    got = [round(r.pct_change, 6) for r in growth.daily_change(df).orderBy("day").collect()]
    assert got == [10.0, -10.0]


def test_series_fitted_together_equal_each_alone():
    draw, t = np.random.default_rng(5), np.arange(40.0)
    rows = np.array([np.round(size / (1 + np.exp(-0.15 * (t - late))) * draw.uniform(0.97, 1.03, 40)) for size, late in ((900, 20), (7000, 35), (50, 5), (0, 1))])
    found, errors = growth.fit_logistics(t, rows, [1, 2, 3, 4], n_random=10, iters=30, polish_iters=30)
    for i, (p, error) in enumerate(zip(found, errors)):
        alone, its_error = growth.fit_logistic(t, rows[i], i + 1, n_random=10, iters=30, polish_iters=30)
        assert np.allclose(p, alone, rtol=1e-6) and np.isclose(error, its_error, rtol=1e-6, atol=1e-15)
