"""Main axes per group against a plain eigenvector computation, and the trimmed plot data of layers."""

import numpy as np

from tidewater.operators import projection, textmodel
from tidewater.plans import textjobs
from tidewater.sources.tables import Tables


def plain(vectors):
    centred = vectors - vectors.mean(0)
    return centred @ np.linalg.eigh(centred.T @ centred)[1][:, [-1, -2]]


def equal_but_for_sign(got, expected):
    return all(np.allclose(g, e, atol=1e-8) or np.allclose(g, -e, atol=1e-8) for g, e in zip(got.T, expected.T))


def test_axes_of_each_group(spark):
    draw = np.random.default_rng(1)
    groups = {g: 1000 * k + draw.normal(0, [9, 5, 2, 1], (n, 4)) @ draw.normal(0, 1, (4, 4)) for k, (g, n) in enumerate([(1, 700), (2, 90), (None, 40)])}
    rows = [(g, i, v.tolist()) for g, vectors in groups.items() for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "layer int, i int, vector array<double>").repartition(7)
    got = projection.project_groups(df, "layer").orderBy("i").collect()
    for g, vectors in groups.items():
        assert equal_but_for_sign(np.array([(r.x, r.y) for r in got if r.layer == g]), plain(vectors))


def test_layers_are_trimmed_by_their_own_bands(spark, sf001):
    scores = Tables(spark, sf001).token_scores.collect()
    sentiment = {r.post_id: r.sentiment for r in Tables(spark, sf001).posts.select("post_id", "sentiment").collect()}
    expected = {}
    for layer in {r.layer for r in scores}:
        states = {}
        for r in scores:
            usable = [g for g in r.grads or [] if g is not None and len(g) == 8 and None not in g]
            if r.layer == layer and usable:
                states[r.doc_id] = np.mean(usable, 0)
        points = plain(np.array(list(states.values())))
        lo, hi = np.quantile(points, [0.05, 0.95], axis=0)
        expected |= {(i, layer): p for i, p in zip(states, points) if ((p >= lo) & (p <= hi)).all()}
    got = {(r.doc_id, r.layer): r for r in textjobs.layer_projection_trim(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key, (x, y) in expected.items():
        label = sentiment.get(key[0])
        assert np.allclose(np.abs([got[key].x, got[key].y]), np.abs([x, y]), atol=1e-8) and got[key].sentiment == (1 if label == 4 else label)


def test_tokens_without_all_values_are_skipped(spark):
    rows = [(1, 12, [[1.0, 2.0], [3.0, None], [3.0], None, [3.0, 6.0]]), (2, 12, [[1.0]]), (3, 12, None)]
    got = textmodel.hidden_states(spark.createDataFrame(rows, "doc_id long, layer int, grads array<array<float>>"), 2).collect()
    assert [(r.doc_id, r.vector) for r in got] == [(1, [2.0, 4.0])]
