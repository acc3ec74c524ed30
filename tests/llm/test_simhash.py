"""Near duplicates by SimHash against a comparison of every pair."""

import random

import numpy as np
import xxhash

from tidewater.llm import simhash

DOCS = "doc_id long, text string, fingerprint string, root int"


def made_up_rows():
    """Made-up texts: copies, near copies, empty and null texts, a repeated row, a null id, a clashing column."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefg", k=4))
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, " \n ", None, None), (4, "One", "y", 2), (4, "One", "y", 2), (None, "two words", "y", 3)]
    for group in range(12):
        words = [word() for _ in range(300)]
        for copy in range(draw.choice([1, 2, 9])):
            edited = list(words)
            for _ in range(copy // 2):
                edited[draw.randrange(300)] = word()
            rows.append((100 * group + copy + 10, " ".join(edited).capitalize(), None, copy))
    return rows


def brute_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, max_bits):
    """Smallest index that each fingerprint is linked to."""
    least = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    least[i] = least[j] = min(least[i], least[j])
    return least


def test_groups_equal_those_of_all_pairs(spark):
    rows = sorted(made_up_rows(), key=lambda r: (r[0] is None, r[0] or 0))
    prints = [brute_print(r[1]) for r in rows]
    least = brute_groups(prints, 3)
    expected = sorted((r[0] or -1, p, rows[k][0] or -1) for r, p, k in zip(rows, prints, least))
    docs = spark.createDataFrame(rows, DOCS)
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.fingerprint % (1 << 64), r.component_id or -1) for r in got) == expected
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(least))


def test_dense_buckets_are_split_without_losing_links(spark):
    draw = np.random.default_rng(5)
    centre = int(draw.integers(1 << 62))
    near = {centre ^ sum(1 << int(b) for b in draw.choice(20, draw.integers(8), replace=False)) for _ in range(150)}
    far = {int(x) for x in draw.integers(0, 1 << 62, 50)}
    prints = sorted(near | far)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.near_links(frame, 3, bucket_rows=100)
    roots = {r.id: r.root for r in simhash.components(links).collect()}
    groups = {}
    for p, least in zip(prints, brute_groups(prints, 3)):
        groups.setdefault(roots.get(p, p), set()).add(least)
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(brute_groups(prints, 3)))


def test_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(500)], "a long, b long")
    assert len({r.root for r in simhash.components(links).collect()}) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.first_of_each_group(docs).count() == 0
