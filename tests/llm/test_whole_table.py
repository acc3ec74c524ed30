"""Exact copies, likeness to a target and the manifest, against plain versions on small made-up tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import exact_copies, manifest, resampling

DOCS = "doc_id long, text string, lang string, rank int, run string"
ODD = [None, "", " ", "\t\n", "\x0b x", " x", "x", "Été à  Paris.\r\nfoo", "été à Paris. foo", "a" * 70_000, "a" * 69_999 + "b",
       " x", "x\x00y", "-" * 200 + "\n" + "ab " * 900]


def docs_of(spark, texts):
    """``texts`` with a null and a repeated row, and columns whose names clash with those of the operators."""
    rows = [(i if i else None, t, [None, "it", "", "é"][i % 4] if i % 3 else "en", 1, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


def made_up_texts(n, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioubcdfgéÀ9", k=draw.randint(1, 9))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(n)]


def test_equal_texts_form_one_group_over_all_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tables would get one partition
    try:
        texts = ODD + made_up_texts(40) + ["the  same\ttext"] * 500 + ["the same text"] * 500
        docs = docs_of(spark, texts)
        got = exact_copies.copies(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    assert len(got) == docs.count()
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)
    first = exact_copies.first_copies(docs)
    assert first.columns == docs.columns and first.count() == len(groups)


def test_crcs_equal_the_library(spark):
    features = ["", "a", "é", "ab", "zz", "x" * 64, "y" * 65, *"one two three four".split()]
    array = pa.array(["cut off", *features]).slice(1)
    assert resampling.crcs(array).tolist() == [zlib.crc32(f.encode()) for f in features]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_prefers_what_the_target_is_like(spark, longest):
    texts = ODD + made_up_texts(150)
    docs, target = docs_of(spark, texts), docs_of(spark, [None, *made_up_texts(6, 2), *texts[20:25]])

    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus = Counter(b for _, _, found in rows for b in found)
    wanted = Counter(b for r in target.collect() for b in features(r.text)[1])
    total, total_wanted = sum(corpus.values()) + 500, sum(wanted.values()) + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * total_wanted))) for b in range(500)]
    scored = []
    for i, n_words, found in rows:
        chance = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        scored.append((n_words, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance / 2**32)))))
    able = sorted((s for s in scored if s[0] >= 20), key=lambda s: (-s[4], s[1] is None, s[1]))
    got = resampling.draw(docs, target, percent=30, n_buckets=500, longest=longest).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(s[1:] for s in scored)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [(r["rank"], r.doc_id) for r in ranked] == [(k + 1, s[1]) for k, s in enumerate(able[: len(able) * 30 // 100])]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return levels


def test_each_row_has_a_proof_that_finds_a_change(spark):
    docs = docs_of(spark, (ODD + made_up_texts(30)) * 12)  # over 256 rows in a tree, so three written levels
    columns = ["doc_id", "lang", "text"]
    rows = docs.withColumn("leaf", manifest.row_digest(*map(F.col, columns))).withColumn(
        "found", F.when(F.col("doc_id") % 5 == 0, manifest.row_digest(F.col("doc_id"), F.col("lang"), F.lit("changed"))).otherwise(F.col("leaf")))
    built = manifest.build(rows, "lang", ["doc_id"], ["doc_id", "found"])
    got = Counter(tuple(r) for r in manifest.verify(built, "found", ["doc_id", "found"]).collect())

    trees = defaultdict(list)
    for r in rows.collect():
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.lang, r.text)]
        assert r.leaf == sha("".join(values))
        trees[r.lang].append((r.doc_id is not None, r.doc_id or 0, r.leaf, r.found, r.doc_id))
    grown = [(sorted(trees[g]), levels_of([x[2] for x in sorted(trees[g])])) for g in sorted(trees, key=lambda g: (g is not None, (g or "").encode()))]
    top = levels_of([levels[-1][0] for _, levels in grown])
    expected = Counter()
    for number, (leaves, levels) in enumerate(grown):
        for place, (_, _, leaf, found, doc_id) in enumerate(leaves):
            proof, node = "", found
            for above, at in ((levels, place), (top, number)):
                for level in above[:-1]:
                    beside = "".join(level[at ^ 1 : (at ^ 1) + 1])
                    proof, node, at = proof + beside, sha(beside + node if at % 2 else node + beside), at // 2
            expected[doc_id, found, leaf, levels[-1][0], top[-1][0], sha(proof), node, node == top[-1][0]] += 1
    assert got == expected and {r[-1] for r in got} == {True, False}


def test_empty_tables(spark):
    docs = docs_of(spark, ["x"]).limit(0)
    assert exact_copies.copies(docs).count() == 0
    assert resampling.draw(docs, docs).count() == 0
    rows = docs.withColumn("leaf", manifest.row_digest(F.col("text")))
    assert manifest.verify(manifest.build(rows, "lang", ["doc_id"], ["doc_id"]), "leaf", ["doc_id"]).count() == 0
