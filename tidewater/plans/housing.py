"""Housing jobs: clean listing cards, resolve their addresses, add location features, rank.

Each public function takes a session and the folder holding the collected tables and
returns a DataFrame; the ``*_from`` helpers take DataFrames so jobs can be chained.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.operators import linkage, listings, searches, spatial
from tidewater.operators.quantiles import exact_quantiles, quantile_columns
from tidewater.plans.stages import files_digest, read_marker, run_stage, write_marker
from tidewater.session import materialize, shared_dir
from tidewater.sources.tables import Tables


# ---------------------------------------------------------------- cleaning

def listing_etl(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing cards cleaned into one typed row per card."""
    return listings.clean_listings(Tables(spark, root).listings)


def street_phrase(spark: SparkSession, root: str) -> DataFrame:
    """Street phrase of every listing title."""
    return listings.street_phrases(Tables(spark, root).listings)


def address_key(spark: SparkSession, root: str) -> DataFrame:
    """Order-free token key of every listing's street phrase."""
    return listings.address_keys(Tables(spark, root).listings)


def street_number_split(spark: SparkSession, root: str) -> DataFrame:
    """Street name and house number of every listing with a street phrase."""
    return listings.split_street_numbers(Tables(spark, root).listings)


def listing_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per listing url, with first and last seen times."""
    return listings.current_state(Tables(spark, root).listings)


def upsert_listing_state(spark: SparkSession, cards: DataFrame, state_root: str) -> DataFrame:
    """Merge new raw cards into the current-state table under ``state_root`` and return its rows.

    Cards already merged (by card id) are skipped, so rerunning over merged input changes
    nothing; the per-url merge is order-free, so any split of the input in any order gives
    the same table. Each version is committed as a new attempt folder plus a marker.
    """
    done = read_marker(spark, state_root, "listing-state")
    old = spark.read.parquet(done["path"]) if done else None
    new = cards
    if old is not None:
        merged_ids = old.select("url", F.explode("card_ids").alias("card_id"))
        new = cards.join(merged_ids, ["url", "card_id"], "left_anti")
    state = listings.state_of(new)
    if old is not None:
        state = listings.merge_states(old, state)
    path = f"{state_root.rstrip('/')}/listing-state/v-{uuid.uuid4().hex[:12]}"
    state.write.parquet(path)
    write_marker(spark, state_root, "listing-state", {"path": path})
    return listings.state_view(spark.read.parquet(path))


# ---------------------------------------------------------------- linkage

def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """The address gazetteer, materialized because most jobs read it several times."""
    return materialize(linkage.build_gazetteer(Tables(spark, root).civic_numbers))


def gazetteer_build(spark: SparkSession, root: str) -> DataFrame:
    return linkage.build_gazetteer(Tables(spark, root).civic_numbers)


def exact_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose address key equals a gazetteer key, and the unmatched rest flagged."""
    return linkage.exact_geocode(listings.street_phrases(Tables(spark, root).listings), gazetteer(spark, root))


def spelling_correction(spark: SparkSession, root: str) -> DataFrame:
    """Unknown street-phrase tokens, their one-edit correction and the cards they affect."""
    keys = materialize(listings.address_keys(Tables(spark, root).listings)).where(F.col("key") != "")
    observed = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"))
    return linkage.spelling_corrections(observed, gazetteer(spark, root))


def token_overlap_match(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy gazetteer match of listings that have no exact key match."""
    g = gazetteer(spark, root)
    phrases = materialize(listings.street_phrases(Tables(spark, root).listings))
    unmatched = (linkage.exact_geocode(phrases, g).where(~F.col("matched")).select("card_id", "key")
                 .join(phrases, "card_id"))
    matched = linkage.fuzzy_match_cards(unmatched, g)
    return matched.select("card_id", "matched_address", "score", "zone_id", "lat", "lon")


def geocode_from(cleaned: DataFrame, g: DataFrame) -> tuple[DataFrame, DataFrame]:
    return linkage.geocode_cards(cleaned.select("card_id", "address"), g)


def address_geocoding(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned listing resolved to a gazetteer address (spelling, exact, fuzzy)."""
    resolved, _ = geocode_from(listing_etl(spark, root), gazetteer(spark, root))
    return resolved


def address_geocoding_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per card: original address, chosen address, method, score and the reason for a drop."""
    _, audit = geocode_from(listing_etl(spark, root), gazetteer(spark, root))
    return audit


# ---------------------------------------------------------------- place layers and features

def store_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spatial.store_points(t.map_features, t.civic_numbers)


def metro_stops(spark: SparkSession, root: str) -> DataFrame:
    return spatial.metro_stops(Tables(spark, root).map_features)


def park_centres(spark: SparkSession, root: str) -> DataFrame:
    return spatial.park_centres(Tables(spark, root).map_features)


def _address_points(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer(spark, root).select("address", "lat", "lon")


def _stores(spark: SparkSession, root: str) -> DataFrame:
    return materialize(store_points(spark, root))


def nearest_store_by_brand(spark: SparkSession, root: str) -> DataFrame:
    cols = {b: f"dist_{b}" for b in spatial.STORE_BRANDS}
    return spatial.nearest_by_category(_address_points(spark, root), _stores(spark, root), "address",
                                       "feature_id", "brand", cols)


def nearest_store_argmin(spark: SparkSession, root: str) -> DataFrame:
    feats = spatial.store_features(_address_points(spark, root), _stores(spark, root), "address")
    return feats.select("address", "dist_min_store", "nearest_brand")


def stores_within_radii(spark: SparkSession, root: str) -> DataFrame:
    return spatial.store_counts(_address_points(spark, root), _stores(spark, root), "address")


def nearest_metro(spark: SparkSession, root: str) -> DataFrame:
    metros = metro_stops(spark, root).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return spatial.metro_features(_address_points(spark, root), metros, "address")


def nearest_park(spark: SparkSession, root: str) -> DataFrame:
    return spatial.park_features(_address_points(spark, root), park_centres(spark, root), "address")


def nearest_school(spark: SparkSession, root: str) -> DataFrame:
    schools = spatial.state_schools(Tables(spark, root).map_features)
    return spatial.school_features(_address_points(spark, root), schools, "address")


def incidents_within_1km(spark: SparkSession, root: str) -> DataFrame:
    incidents = spatial.incident_points(Tables(spark, root).incident_reports)
    return spatial.crime_features(_address_points(spark, root), incidents, "address")


def distance_to_centre(spark: SparkSession, root: str) -> DataFrame:
    pts = _address_points(spark, root)
    return pts.select("address", spatial.distance_to_centre(pts).alias("dist_centre"))


ENRICHMENT_COLUMNS = (["card_id"] + [f"dist_{b}" for b in spatial.STORE_BRANDS]
                      + ["stores_025", "stores_05", "stores_1", "dist_min_store", "nearest_brand", "metro_name",
                         "metro_lines", "dist_metro", "park_area", "dist_park", "dist_school"]
                      + [f"crimes_{c.replace('-', '_')}" for c in spatial.CRIME_CATEGORIES]
                      + ["crimes_all", "dist_centre"])


def enrich_from(geocoded: DataFrame, t: Tables) -> DataFrame:
    """Location features for geocoded cards, computed once per distinct matched address."""
    points = geocoded.select(F.col("matched_address").alias("address"), "lat", "lon")
    feats = spatial.location_features(
        points, "address",
        stores=materialize(spatial.store_points(t.map_features, t.civic_numbers)),
        metros=spatial.metro_stops(t.map_features),
        parks=spatial.park_centres(t.map_features),
        schools=spatial.state_schools(t.map_features),
        incidents=spatial.incident_points(t.incident_reports))
    feats = materialize(feats)
    out = geocoded.select("card_id", F.col("matched_address").alias("address")).join(feats, "address")
    return out.select(*ENRICHMENT_COLUMNS)


def location_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every geocoded listing with store, metro, park, school, crime and centre features."""
    t = Tables(spark, root)
    geocoded = materialize(address_geocoding(spark, root))
    return enrich_from(geocoded, t)


# ---------------------------------------------------------------- staged run

HOUSING_STAGES = ["listing_etl", "address_geocoding", "location_enrichment"]


def stage_root_for(spark: SparkSession, root: str, name: str = "housing-stages") -> str:
    """The stage folder of one input folder, which later sessions with the same shared folder find again."""
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/{name}-{digest}"


def run_housing_stages(spark: SparkSession, root: str, stage_root: str, stop_after: str | None = None
                       ) -> DataFrame | None:
    """Clean → geocode → enrich, each stage persisted; complete stages are skipped on rerun.

    When a file of the input tables has changed, all stages are built anew.

    ``stop_after`` ends the run after the named stage (to simulate an interruption).
    """
    t = Tables(spark, root)
    inputs = files_digest([t.listings, t.civic_numbers, t.map_features, t.incident_reports])
    cleaned = run_stage(spark, stage_root, "listing_etl", lambda: listings.clean_listings(t.listings), inputs)
    if stop_after == "listing_etl":
        return None

    def geocode():
        g = materialize(linkage.build_gazetteer(t.civic_numbers))
        resolved, _ = geocode_from(cleaned, g)
        return resolved

    geocoded = run_stage(spark, stage_root, "address_geocoding", geocode, inputs)
    if stop_after == "address_geocoding":
        return None
    return run_stage(spark, stage_root, "location_enrichment", lambda: enrich_from(geocoded, t), inputs)


def stage_restart(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Final enriched table of the staged housing run, resuming from its last complete stage."""
    final = run_housing_stages(spark, root, stage_root or stage_root_for(spark, root))
    return final.select("card_id", "stores_1", "dist_min_store", "dist_centre", "crimes_all")


# ---------------------------------------------------------------- selections and summaries

def _priced_geocoded(spark: SparkSession, root: str) -> DataFrame:
    cleaned = listing_etl(spark, root)
    resolved = address_geocoding(spark, root)
    return (resolved.select("card_id", "zone_id", "zone_name").join(cleaned, "card_id")
            .where(F.col("price").isNotNull() & (F.col("price") > 30000)))


def zone_min_rows_from(rows: DataFrame, min_obs: int = 5) -> DataFrame:
    """Drop rows whose zone holds fewer than ``min_obs`` rows; rows without a zone stay."""
    small = (rows.where(F.col("zone_id").isNotNull()).groupBy("zone_id").count()
             .where(F.col("count") < min_obs).select("zone_id"))
    return rows.join(small, "zone_id", "left_anti")


def zone_min_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _priced_geocoded(spark, root)
    return zone_min_rows_from(rows).select("card_id", "zone_id", "price")


def _current_geocoded(spark: SparkSession, root: str) -> DataFrame:
    """The newest card of each url, cleaned, with its gazetteer address; only these cards are looked up."""
    t = Tables(spark, root)
    cleaned = materialize(listings.clean_listings(t.listings.join(listings.newest_card_ids(t.listings), "card_id", "left_semi")))
    resolved, _ = geocode_from(cleaned, gazetteer(spark, root))
    return cleaned.join(resolved.select("card_id", "zone_id", "zone_name", "matched_address", "lat", "lon"), "card_id")


def current_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each url's newest card with its location features and when the url was first seen."""
    t = Tables(spark, root)
    current = materialize(_current_geocoded(spark, root))
    seen = t.listings.groupBy("url").agg(F.min("fetched_at").alias("first_seen"))
    return current.join(enrich_from(current, t), "card_id").join(seen, "url")


def listing_digest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each saved search, the k newest current listings that meet it."""
    current = _current_geocoded(spark, root).select("card_id", "url", "fetched_at", "price", "area", "rooms", "auction", "zone_id", "zone_name")
    hits = searches.newest_hits(materialize(current), Tables(spark, root).saved_searches, k)
    return hits.select("search_id", "rank", "card_id", "url", "fetched_at", "price", "area", "rooms", "zone_id", "zone_name")


def search_grid(spark: SparkSession, root: str) -> DataFrame:
    """The addresses to fetch for all saved searches, with what each filter value means."""
    t = Tables(spark, root)
    return searches.search_grid(t.saved_searches, t.search_filters)


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged asking price of every listing, and the change at their start."""
    return listings.price_periods(listing_etl(spark, root))


def zone_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: current listings and median, lowest and highest price per m².

    The medians are exact, and no zone's values are ever buffered in one task.
    """
    current = _current_geocoded(spark, root)
    rows = materialize(current.where(F.col("zone_id").isNotNull())
                       .select("zone_id", "zone_name", "price_per_sqm"))
    base = rows.groupBy("zone_id").agg(F.first("zone_name").alias("zone_name"),
                                       F.count(F.lit(1)).alias("n_listings"),
                                       F.min("price_per_sqm").alias("min_ppsqm"),
                                       F.max("price_per_sqm").alias("max_ppsqm"))
    med = exact_quantiles(rows, ["price_per_sqm"], [0.5], ["zone_id"]).select("zone_id", F.col("value").alias("median_ppsqm"))
    return base.join(med, "zone_id", "left").select("zone_id", "zone_name", "n_listings", "median_ppsqm",
                                                    "min_ppsqm", "max_ppsqm")


def zone_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and condition band: current listings and exact quartiles of their price per m²."""
    current = _current_geocoded(spark, root)
    return band_quartiles(current.where(F.col("zone_id").isNotNull()))


def band_quartiles(rows: DataFrame) -> DataFrame:
    """Counts and price quartiles of the listings ``rows`` by ``zone_id`` and ``condition_band``; a null band is its own."""
    rows = materialize(rows.select("zone_id", "zone_name", "condition_band", "price_per_sqm",
                                   F.to_json(F.struct("zone_id", "condition_band")).alias("band")))
    result = rows.groupBy("band", "zone_id", "condition_band").agg(
        F.min("zone_name").alias("zone_name"), F.count("*").alias("n_listings"), F.count("price_per_sqm").alias("n_priced"))
    result = result.withColumn("zone_name", F.min("zone_name").over(Window.partitionBy("zone_id")))
    quartiles = {name: ("price_per_sqm", share) for name, share in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))}
    found = exact_quantiles(rows, ["price_per_sqm"], [0.25, 0.5, 0.75], ["band"])
    return result.join(quantile_columns(found, ["band"], quartiles), "band", "left").drop("band")
