"""Consecutive numbering, and nearest places without a distance limit."""

from pyspark.sql import functions as F

from tidewater.operators import spatial, vectors


def test_numbers_have_no_gap_or_repeat(spark):
    rows = spark.range(200_000).select("id", (F.xxhash64("id") % 1000).alias("score"), F.md5(F.col("id").cast("string")).alias("name"))
    numbered = vectors.sequential_index(rows, [F.col("score").desc(), F.col("id").asc()], "seq").select("seq", "score", "id")
    got = [tuple(r) for r in numbered.orderBy("seq").collect()]
    assert [r[0] for r in got] == list(range(200_000))
    assert got == sorted(got, key=lambda r: (-r[1], r[2]))


def test_manifest_numbers_all_matches(spark):
    matches = spark.range(5000).select(F.col("id").alias("photo_id"), F.concat(F.lit("p/"), "id").alias("path"), F.lit(True).alias("matched"))
    got = vectors.match_manifest(matches).orderBy("photo_id").collect()
    assert [r.seq for r in got] == list(range(5000)) and got[7].out_name == "saved_file_7.png"


def test_place_on_the_other_side_of_the_earth_is_found(spark):
    points = spark.createDataFrame([(1, 45.0, 9.0)], "id long, lat double, lon double")
    places = spark.createDataFrame([(7, -44.0, -171.0)], "place long, lat double, lon double")
    row = spatial.nearest_place(points, places, "id", "place").first()
    assert row.place == 7 and 19_000 < row.dist < 20_100
