"""Properties of the text and photo jobs that have no fixed output."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import textmodel, vectors
from tidewater.plans import photos, textjobs


def test_split_counts_are_exact(spark, sf001):
    split = textjobs.sentiment_split(spark, sf001).cache()
    rows = textjobs.textmodel.labelled(textjobs.Tables(spark, sf001).posts)
    for label, n in [(r.label, r["count"]) for r in rows.groupBy("label").count().collect()]:
        k = int(n * 0.625)
        part = {r.part: r["count"] for r in split.where(F.col("label") == label).groupBy("part").count().collect()}
        assert part.get("train", 0) + part.get("test", 0) == k
        assert part.get("train", 0) == int(k * 0.8)
    again = textjobs.sentiment_split(spark, sf001)
    assert split.exceptAll(again).count() == 0


def test_classifier_beats_majority(spark, sf001):
    scored = textjobs.sentiment_model_training(spark, sf001).cache()
    n = scored.count()
    majority = max(r["count"] for r in scored.groupBy("label").count().collect()) / n
    acc = scored.where(F.col("predicted") == F.col("label")).count() / n
    assert acc >= majority + 0.10
    m = textmodel.classification_metrics(scored).first()
    assert abs(m.accuracy - 100 * acc) < 1e-9


def test_metrics_tie_goes_to_first_index(spark):
    rows = spark.createDataFrame([(0, 0.5, 0.5), (1, 0.5, 0.5)], "label int, logit_0 double, logit_1 double")
    m = textmodel.classification_metrics(rows).first()
    assert m.accuracy == 50.0 and abs(m.cross_entropy - np.log(2)) < 1e-12


def test_subword_merge_example(spark):
    df = spark.createDataFrame([(1, ["[CLS]", "play", "##ing", "[SEP]"], [0.1, 0.2, 0.6, 1.0], [0, 0, 1, 0])],
                               "doc_id long, tokens array<string>, scores array<double>, token_types array<int>")
    rows = textmodel.merge_subwords(df).collect()
    assert [(r.word, round(r.score, 9), r.token_type) for r in rows] == [("playing", 0.4, 0)]


def test_vote_match_needs_strict_majority(spark):
    base = spark.createDataFrame([(i, f"b{i}", [float(i), 0.0]) for i in range(4)],
                                 "photo_id long, path string, vector array<float>")
    faces = spark.createDataFrame([(10, "x/a.jpg", 0, [0.5, 0.0]), (11, "x/b.jpg", 0, [1.5, 0.0]),
                                   (12, "x/c.JPG", 0, [1.0, 0.0])],
                                  "photo_id long, path string, face_no int, vector array<float>")
    got = {r.photo_id: (r.best_share, r.matched) for r in
           vectors.vote_match(faces, vectors.scan_photos(faces), base, tolerance=1.0).collect()}
    # 0.5 is within 1.0 of 0 and 1 only: 2 of 4 is not a majority; 1.0 reaches 0, 1 and 2: 3 of 4
    assert got[10] == (0.5, False) and got[12] == (0.75, True)


def test_projection_is_centred_and_ordered(spark, sf001):
    p = photos.face_projection_2d(spark, sf001).toPandas()
    assert abs(p.x.mean()) < 1e-9 and abs(p.y.mean()) < 1e-9 and p.x.var() >= p.y.var()


def test_sequential_index_is_gapless(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    seq = vectors.sequential_index(df, "k").orderBy("k").toPandas()
    assert list(seq.seq) == list(range(1000))
