"""Prefix-filtered fuzzy matching equals an all-pairs scoring done in plain Python."""

import re
import statistics

from pyspark.sql import functions as F

from tidewater.operators import linkage, listings
from tidewater.plans import housing
from tidewater.sources.tables import Tables


def brute_force(queries, gazetteer, threshold=0.6):
    def weight(tokens):
        return sum(0.5 if t.isdigit() else 1.0 for t in tokens)

    out = {}
    for qid, key, address in queries:
        q = set(t for t in key.split(" ") if t)
        total = weight(q)
        best, cands = None, []
        for gid, gkey, gaddr in gazetteer:
            s = weight(q & set(gkey.split(" "))) / total
            if best is None or s > best + 1e-12:
                best, cands = s, [(gid, gaddr)]
            elif abs(s - best) <= 1e-12:
                cands.append((gid, gaddr))
        if best is None or not best > threshold + 1e-12:
            continue
        m = re.search(r"\b([0-9]+)\b", address)

        def num(a):
            n = re.search(r"[0-9]+", a)
            return float(n.group(0)) if n else float("inf")
        if m:
            qn = float(m.group(1))
            pick = min(cands, key=lambda c: (abs(num(c[1]) - qn), c[0]))
        else:
            nums = sorted(num(a) for _, a in cands)
            med = nums[(len(nums) - 1) // 2]
            pick = min((c for c in cands if num(c[1]) == med), key=lambda c: c[0])
        out[qid] = (pick[1], round(best, 9))
    return out


def test_fuzzy_match_equals_all_pairs(spark, sf001):
    g = housing.gazetteer(spark, sf001)
    phrases = listings.street_phrases(Tables(spark, sf001).listings)
    unmatched = linkage.exact_geocode(phrases, g).where(~F.col("matched")).select("card_id", "key") \
        .join(phrases, "card_id")
    queries = (unmatched.groupBy("key", linkage.query_number().alias("_qn")).agg(F.min("address").alias("address"))
               .withColumn("qid", F.xxhash64("key", "_qn")).select("qid", "key", "address"))
    q_rows = [tuple(r) for r in queries.collect()]
    g_rows = [(r.first_civic_id, r.key, r.address) for r in g.collect()]
    want = brute_force(q_rows, g_rows)
    got = {r.qid: (r.matched_address, round(r.score, 9)) for r in linkage.token_overlap_match(queries, g).collect()}
    assert got == want
    assert len(want) > 0


def test_odd_keys_equal_all_pairs(spark):
    streets = ["rossi via", "verdi via", "8 2001 ottobre via", "8 marzo via", "rossi viale", "via", "25 aprile piazza", "marzo rossi via"]
    entries = [(i, " ".join(sorted(f"{s} {n}".split())), f"{s} {n}".strip()) for i, (s, n) in enumerate(
        (s, n) for s in streets for n in ("1", "2", "10", "10 a", "30", "", "8"))]
    keys = ["via", "12 via", "10", "1 2", "8 10 2001", "8 10 2001 via", "10 30 8 via", "rossi", "rossi via", "neri via", "9 marzo via", "2001 8 ottobre",
            "bianchi rossi verdi via", "via via", "marzo rossi via viale", "a via", "0 via"]
    queries = [(f"{k}/{address}", k, address) for k in keys for address in (k, "no number", f"x {k.split()[0]}")]
    gazetteer = spark.createDataFrame([(i, k, a, 1, "z", 1, 45.0, 9.0) for i, k, a in entries],
                                      "first_civic_id long, key string, address string, zone_id int, zone_name string, municipio int, lat double, lon double")
    got = linkage.token_overlap_match(spark.createDataFrame(queries, "qid string, key string, address string"), gazetteer)
    want = brute_force(queries, entries)
    assert {r.qid: (r.matched_address, round(r.score, 9)) for r in got.collect()} == want and len(want) > 20


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_spelling_equals_all_pairs(spark, sf001):
    g = housing.gazetteer(spark, sf001)
    keys = listings.address_keys(Tables(spark, sf001).listings).where(F.col("key") != "")
    got = {r.token: (r.correction, r.n_cards) for r in linkage.spelling_corrections(keys, g).collect()}
    known = {t for r in g.select("key").collect() for t in r.key.split(" ") if t}
    rows = [r.key for r in keys.collect()]
    counts = {}
    for k in rows:
        for t in set(k.split(" ")):
            if t:
                counts[t] = counts.get(t, 0) + 1
    want = {}
    for t, n in counts.items():
        if len(t) >= 4 and t not in known:
            close = sorted(k for k in known if levenshtein(t, k) == 1)
            want[t] = (close[0] if close else None, n)
    assert got == want


def gazetteer_of(spark, entries):
    return spark.createDataFrame([(i, k, a, 1, "z", 1, 45.0, 9.0) for i, k, a in entries],
                                 "first_civic_id long, key string, address string, zone_id int, zone_name string, municipio int, lat double, lon double")


def test_long_names_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linkage, "LONG", 2)
    streets = ["via", "rossi via", "mario rossi via", "anna mario rossi via", "anna bianchi mario rossi verdi via", "8 marzo 2001 via", "8 marzo 2001 della festa via"]
    entries = [(i, " ".join(sorted(f"{s} {n}".split())), f"{s} {n}") for i, (s, n) in enumerate((s, n) for s in streets for n in (1, 2, 10, 30))]
    keys = ["5 via", "9 rossi via", "mario rossi via", "12 anna rossi via", "3 anna carla mario rossi via", "anna bianchi mario neri rossi via", "8 2001", "2001 8 festa via",
            "2001 30 8 marzo via", "10 2001 30 8", "10 2001 30 8 neri"]
    queries = [(f"{k}/{a}", k, a) for k in keys for a in (k, "no number")]
    got = linkage.token_overlap_match(spark.createDataFrame(queries, "qid string, key string, address string"), gazetteer_of(spark, entries))
    want = brute_force(queries, entries)
    assert {r.qid: (r.matched_address, round(r.score, 9)) for r in got.collect()} == want and len(want) > 10


def test_common_words_do_not_multiply_queries_and_streets(spark, monkeypatch):
    kept, written = [], linkage.materialize
    monkeypatch.setattr(linkage, "materialize", lambda rows: kept.append(written(rows)) or kept[-1])
    entries = [(i, f"{i} dei s{i} via", f"via dei s{i} {i}") for i in range(300)]
    queries = spark.createDataFrame([(i, f"dei q{i} via", f"via dei q{i}") for i in range(300)], "qid int, key string, address string")
    got = linkage.token_overlap_match(queries, gazetteer_of(spark, entries)).collect()
    assert len(got) == 300 and {r.matched_address for r in got} == {"via dei s149 149"}
    assert sum(rows.count() for rows in kept) < 20 * 300
