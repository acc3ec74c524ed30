"""Fold balance and type narrowing, on rows built here."""

from tidewater.operators import profile


def test_narrow_types_round_trip(spark):
    df = spark.createDataFrame([(1.0, 1.5, 300.0, None), (2.0, 2.25, 70000.0, 1.0), (3.0, 0.1, 5.0, 2.0)],
                               "a double, b double, c double, d double")
    got = {r.column: r.chosen for r in profile.narrow_types(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": "tinyint", "b": "float", "c": "int", "d": "float"}


def test_first_seen_codes_decode(spark):
    df = spark.createDataFrame([(3, "x"), (1, "y"), (2, None), (4, "y")], "card_id long, v string")
    codes = {(r.value, r.code) for r in profile.first_seen_codes(df, ["v"], "card_id").collect()}
    assert codes == {("y", 0), (None, 1), ("x", 2)}
