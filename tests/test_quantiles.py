"""Exact quantiles of groups and columns against NumPy."""

import numpy as np
import pandas as pd
import pytest

from tidewater.operators import profile, quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


def check(spark, frame, by, columns):
    df = spark.createDataFrame(frame)
    got = {(*(r[b] for b in by), r["column"], r["prob"]): r.value for r in quantiles.exact_quantiles(df, columns, PROBS, by).collect()}
    expected = {}
    for key, rows in frame.groupby(by) if by else [((), frame)]:
        for c in columns:
            values = rows[c].dropna().to_numpy()
            if len(values):
                expected |= {(*key, c, p): v for p, v in zip(PROBS, np.quantile(values, PROBS))}
    assert got.keys() == expected.keys()
    np.testing.assert_allclose([got[k] for k in expected], list(expected.values()), rtol=1e-14)


def test_thousands_of_small_groups(spark):
    draw = np.random.default_rng(3)
    group = np.repeat(np.arange(12_000), draw.integers(1, 61, 12_000))
    price = draw.lognormal(7.5, 0.8, len(group)).round(2)
    check(spark, pd.DataFrame({"g": group, "price": price}), ["g"], ["price"])


@pytest.mark.parametrize("picked", [20, 400])
def test_large_groups_with_many_ties_are_sketched_more_than_once(spark, monkeypatch, picked):
    monkeypatch.setattr(quantiles, "PICKED", picked)
    draw = np.random.default_rng(4)
    n = 60_000
    frame = pd.DataFrame({
        "g": draw.integers(0, 3, n), "smooth": draw.normal(0, 1, n), "tied": draw.integers(0, 5, n) ** 9.0,
        "mostly_zero": np.where(draw.random(n) < 0.6, 0.0, draw.lognormal(0, 3, n)), "ends": np.where(draw.random(n) < 0.3, np.inf, draw.random(n))})
    check(spark, frame[["g", "smooth", "tied", "mostly_zero"]], ["g"], ["smooth", "tied", "mostly_zero"])
    check(spark, frame, [], ["smooth", "tied"])


def test_null_groups_and_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", None), ("b", float("nan")), ("b", 5.0)], "g string, x double")
    got = {r.g: (r.n, r.value) for r in quantiles.exact_quantiles(df, ["x"], [0.5], ["g"]).collect()}
    assert got == {None: (2, 1.5), "b": (1, 5.0)}
    assert quantiles.exact_quantiles(df.limit(0), ["x"], [0.5]).count() == 0


def test_bands_of_a_group_trim_only_its_own_rows(spark):
    rows = [(g, i, float(i * scale)) for g, scale in (("a", 1), (None, 1000)) for i in range(101)]
    df = spark.createDataFrame(rows, "g string, i int, x double")
    kept = profile.quantile_box(df, ["x"], by=["g"])
    assert sorted((r.g or "", r.i) for r in kept.collect()) == sorted((g or "", i) for g, i, _ in rows if 5 <= i <= 95)
