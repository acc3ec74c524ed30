"""Edge cases of the column expressions, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions import geo, text as tx
from tidewater.operators import linkage


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,price,auction", [
    ("€250.000", 250000.0, "no_asta"), ("da€90.000", 90000.0, "asta"), (None, None, "no_asta"),
    ("€ 713.000", 713000.0, "no_asta"), ("Prezzo su richiesta", None, "no_asta")])
def test_price_and_auction(spark, raw, price, auction):
    assert one(spark, tx.parse_price, raw) == price
    assert one(spark, tx.auction_flag, raw) == auction


def test_discount_and_area(spark):
    assert one(spark, tx.parse_discount, "(-5.5%)") == 5.5
    assert one(spark, tx.parse_area, "85m2") == 85.0
    assert one(spark, tx.parse_area, "85,5 m2") is None


@pytest.mark.parametrize("title,phrase", [
    ("Trilocale v.le Monza, 12, Milano", "viale monza 12"),
    ("Bilocale via Roma 3", ""),
    ("Attico via Verdi angolo corso Como, Milano", "corso como"),
    ("Loft via privata Ada, 3, Milano", "via privata ada 3"),
    (None, None),
])
def test_street_phrase(spark, title, phrase):
    df = spark.createDataFrame([(title,)], "title string")
    assert tx.with_street_phrase(df).first()["address"] == phrase


def test_address_key(spark):
    assert one(spark, tx.address_key, "via f.lli rosà 12a") == "12 a fratelli rosa via"
    assert one(spark, tx.address_key, "") == ""
    assert one(spark, tx.address_key, None) is None
    key = one(spark, tx.address_key, "Via Roma, 5")
    assert one(spark, tx.address_key, key) == key


def test_street_number(spark):
    df = spark.createDataFrame([("via 8 ottobre 2001 5",), ("viale monza 12",)], "a string")
    rows = df.select(tx.street_name("a").alias("s"), tx.street_number("a").alias("n")).collect()
    assert [(r.s, r.n) for r in rows] == [("via ottobre", "5"), ("viale monza", "12")]


def test_social_text(spark):
    # made-up posts for the test
    assert one(spark, tx.clean_social_text, "@a hi &amp; bye http://x.y more") == "hi & bye "
    assert one(spark, tx.clean_social_text, "hi @a") == "hi @a"
    assert one(spark, tx.clean_social_text, "see www.x.it now") == "see "


def test_distances_match_landmark_examples():
    north = geo.distance_py(geo.CENTRE_LAT, geo.CENTRE_LON, geo.CENTRE_LAT + 0.01, geo.CENTRE_LON)
    east = geo.distance_py(geo.CENTRE_LAT, geo.CENTRE_LON, geo.CENTRE_LAT, geo.CENTRE_LON + 0.01)
    assert math.isclose(north, 1.1114, abs_tol=5e-5)
    assert math.isclose(east, 0.7821, abs_tol=5e-5)


def test_spark_distance_equals_python(spark):
    df = spark.createDataFrame([(45.46, 9.19, 45.47, 9.2)], "a double, b double, c double, d double")
    got = df.select(geo.distance_km("a", "b", "c", "d").alias("r")).first()["r"]
    assert math.isclose(got, geo.distance_py(45.46, 9.19, 45.47, 9.2), rel_tol=1e-12)


def test_token_overlap_ties_and_threshold(spark):
    gz = spark.createDataFrame([(a, i) for i, a in enumerate(
        ["via roma 2", "via roma 10", "via roma 30", "via roma 40", "via verdi 11"])], "address string, first_civic_id long")
    gz = gz.select("address", tx.address_key("address").alias("key"), "first_civic_id", F.lit(1).alias("zone_id"),
                   F.lit("z").alias("zone_name"), F.lit(1).alias("municipio"), F.lit(45.0).alias("lat"),
                   F.lit(9.0).alias("lon"))
    q = spark.createDataFrame([(1, "via roma 11"), (2, "via roma"), (3, "via bianchi 11")], "qid long, address string")
    q = q.withColumn("key", tx.address_key("address"))
    got = {r.qid: (r.matched_address, round(r.score, 6)) for r in linkage.token_overlap_match(q, gz).collect()}
    assert got[1] == ("via roma 10", 0.8)
    assert got[2] == ("via roma 10", 1.0)
    assert 3 not in got  # best is "via verdi 11": via + 11 = 1.5 of 2.5, exactly 0.6


def test_spelling_corrections(spark):
    gz = spark.createDataFrame([("garibaldi via",)], "key string")
    obs = spark.createDataFrame([("garibldi via",), ("garibadli via",)], "key string")
    got = {r.token: r.correction for r in linkage.spelling_corrections(obs, gz).collect()}
    assert got == {"garibldi": "garibaldi", "garibadli": None}


def test_exact_percentiles_match_numpy(spark):
    import numpy as np
    from tidewater.operators import profile
    vals = np.random.default_rng(2).normal(0, 1, 3000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = profile.exact_percentiles(df, "x", [0.05, 0.5, 0.99])
    assert np.allclose(got, np.percentile(vals, [5, 50, 99]), atol=1e-12)
