"""Saved searches, price periods, category histograms and zone quartiles on small made-up rows."""

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tidewater.operators import listings, profile, searches
from tidewater.plans import housing
from tidewater.sources.tables import SCHEMAS

DAY = datetime(2026, 1, 1)


def search(search_id, url="u?a=1", price_max=None, area_min=None, area_max=None, rooms_min=None, no_auction=None, zones=None):
    return search_id, DAY, url, price_max, area_min, area_max, rooms_min, no_auction, zones


def test_search_grid(spark):
    saved = spark.createDataFrame([search(1, area_min=35), search(2), search(3)], SCHEMAS["saved_searches"])
    filters = spark.createDataFrame([
        (1, 1, "stato", 1, "nuovo"), (1, 1, "stato", 1, "nuovo"), (1, 2, "stato", None, None),
        (2, 5, "b", 1, None), (2, 5, "b", 2, "two"), (2, 1, "c", 7, "seven"), (2, 1, "c", 8, "eight"), (2, 1, "c", 9, "nine"),
        (99, 1, "b", 1, "of an unknown search")], SCHEMAS["search_filters"])
    got = defaultdict(dict)
    for r in searches.search_grid(saved, filters).collect():
        assert r.url not in got[r.search_id]
        got[r.search_id][r.url] = r.labels
    assert got[1] == {"u?a=1&superficieMinima=35&stato=1": ["nuovo"], "u?a=1&superficieMinima=35": [None]}
    assert got[2] == {f"u?a=1&c={c}&b={b}": [x, y] for (c, x), (b, y) in itertools.product(
        [(7, "seven"), (8, "eight"), (9, "nine")], [(1, "1"), (2, "two")])}
    assert got[3] == {"u?a=1": []} and set(got) == {1, 2, 3}


def test_newest_hits_equal_brute_force(spark):
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    homes = [(i, DAY + timedelta(days=rng.randrange(9)), pick(None, 100.0, 200.0, 300.0), pick(None, 40.0, 80.0), pick(None, "2", "5+"),
              pick("asta", "no_asta"), pick(None, "A", "B", "C")) for i in range(120)]
    saved = [search(i, "u", pick(None, 200), pick(None, 50), pick(None, 60), pick(None, 3), pick(None, False, True),
                    pick(None, [], ["A"], ["B", "B", "C"], ["nowhere"], [None])) for i in range(60)]
    got = defaultdict(list)
    hits = searches.newest_hits(
        spark.createDataFrame(homes, "card_id long, fetched_at timestamp_ntz, price double, area double, rooms string, auction string, zone_name string"),
        spark.createDataFrame(saved, SCHEMAS["saved_searches"]), k=4)
    for r in hits.orderBy("search_id", "rank").collect():
        got[r.search_id].append(r.card_id)
    want = {}
    for key, _, _, price_max, area_min, area_max, rooms_min, no_auction, zones in saved:
        met = [h for h in homes if (price_max is None or h[2] is not None and h[2] <= price_max)
               and (area_min is None or h[3] is not None and h[3] >= area_min)
               and (area_max is None or h[3] is not None and h[3] <= area_max)
               and (rooms_min is None or h[4] is not None and int(h[4][0]) >= rooms_min)
               and (not no_auction or h[5] == "no_asta") and (not zones or h[6] is not None and h[6] in zones)]
        if met:
            want[key] = [h[0] for h in sorted(met, key=lambda h: (h[1], h[0]), reverse=True)[:4]]
    assert got == want


def test_searches_look_at_older_listings_only_for_missing_hits(spark, monkeypatch):
    monkeypatch.setattr(searches, "NEWEST", 8)
    seen, write = [], searches.materialize
    monkeypatch.setattr(searches, "materialize", lambda df: seen.append(write(df)) or seen[-1])
    homes = [(i, DAY + timedelta(hours=i // 2), float(100 + i % 7), float(40 + i % 50), "3", "no_asta", "AB"[i % 2]) for i in range(3000)]
    homes += [(9000, DAY - timedelta(days=1), 5.0, 900.0, "5+", "no_asta", "A")]
    saved = [search(i, zones=[None, ["A"]][i % 2]) for i in range(40)] + [search(50, price_max=10), search(51, area_min=800, zones=["A", "B"])]
    hits = searches.newest_hits(
        spark.createDataFrame(homes, "card_id long, fetched_at timestamp_ntz, price double, area double, rooms string, auction string, zone_name string"),
        spark.createDataFrame(saved, SCHEMAS["saved_searches"]), k=3)
    got = defaultdict(list)
    for r in hits.orderBy("search_id", "rank").collect():
        got[r.search_id].append(r.card_id)
    assert got == {**{i: [[2999, 2998, 2997], [2998, 2996, 2994]][i % 2] for i in range(40)}, 50: [9000], 51: [9000]}
    assert sum(df.count() for df in seen if "home" in df.columns and "search_id" in df.columns) <= 40 * 3 + 2


def test_price_periods(spark):
    prices = [100.0, 100.0, None, 90.0, 100.0]
    rows = [("u", DAY + timedelta(days=i), i, p) for i, p in enumerate(prices)] + [("none", DAY, 9, None), ("free", DAY, 10, 0.0), ("free", DAY, 11, 5.0)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, card_id long, price double")
    got = {(r.url, r.period_no): r for r in listings.price_periods(df).collect()}
    assert {k: (r.price, r.n_cards) for k, r in got.items()} == {
        ("u", 1): (100, 2), ("u", 2): (90, 1), ("u", 3): (100, 1), ("free", 1): (0, 1), ("free", 2): (5, 1)}
    assert got["u", 1].valid_to == got["u", 2].valid_from == DAY + timedelta(days=3) and got["u", 3].valid_to is None
    assert got["u", 2].change_pct == pytest.approx(-10) and got["u", 3].change_pct == pytest.approx(100 / 9)
    assert got["u", 1].change_pct is None and got["free", 2].change_pct is None


def test_category_histograms(spark):
    rows = [("x", float(v)) for v in (0, 1, 1, 10)] + [(None, 5.0), (None, 5.0), ("empty", None)]
    df = spark.createDataFrame(rows, "kind string, size double")
    got = defaultdict(dict)
    for r in profile.category_histograms(df, ["kind"], ["size"], bins=5).collect():
        got[r.category][r.bin] = (r.lower, r.upper, r.n)
    assert got == {"x": {1: (0, 2, 3), 2: (2, 4, 0), 3: (4, 6, 0), 4: (6, 8, 0), 5: (8, 10, 1)},
                   None: {i: (5, 5, 2 if i == 1 else 0) for i in range(1, 6)}}


def test_band_quartiles(spark):
    values = {(1, "new"): [1.0, 2.0, 3.0, 10.0], (1, None): [4.0, None], (2, "new"): [None]}
    rows = [(zone, f"Z{zone}", band, v) for (zone, band), vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "zone_id int, zone_name string, condition_band string, price_per_sqm double")
    for r in housing.band_quartiles(df).collect():
        vs = values.pop((r.zone_id, r.condition_band))
        priced = [v for v in vs if v is not None]
        assert (r.n_listings, r.n_priced, r.zone_name) == (len(vs), len(priced), f"Z{r.zone_id}")
        assert [r.q25, r.q50, r.q75] == (pytest.approx(np.percentile(priced, [25, 50, 75]).tolist()) if priced else [None] * 3)
    assert not values
