"""The corpus pipeline stage by stage on small made-up documents."""

import random

import corpus_pipeline
from tidewater.llm.common import stored

SECRET = "k8Qz3vLp0WxT7rNb5YdM"  # made up for this test


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("aeioubcdfg", k=draw.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(draw.choices(vocabulary, k=90)) for _ in range(60)]
    item = " ".join(draw.choices(vocabulary, k=25))
    texts[1] = None
    texts[2] = "far too short"
    texts[3] = texts[4]
    texts[5] += f"\n{item}"
    texts[6] += f"\npassword = {SECRET}"
    texts = [t and f"Menu of all pages\n{t}" for t in texts]
    rows = [(i, t, None if i % 7 else "it", "host", t and len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, set(range(60))
    expected = {i: t and t.removeprefix("Menu of all pages\n") for i, t in enumerate(texts)}
    for (name, stage), gone in zip(corpus_pipeline.STAGES, [{1, 2}, {4}, {5}, set(), set()]):
        docs = stored(stage(spark, docs, str(tmp_path)), "test-stage")
        left -= gone
        found = {r.doc_id: r.text for r in docs.collect()}
        assert found.keys() == left, name
        assert docs.columns == columns or name == "token ids"
        assert all(found[i] == expected[i] for i in left - {6})
        assert (SECRET in found[6]) == (name not in ("secrets", "token ids"))

    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stored(stage(spark, empty, str(tmp_path)), "test-empty")
    assert empty.count() == 0
