"""Listing cards: cleaning, address phrases and keys, current state per listing.

All steps are projections and one-pass aggregations made of native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.session import materialize

ETL_COLUMNS = ["card_id", "url", "fetched_at", "search_url", "price", "old_price", "auction", "discount",
               "area", "price_per_sqm", "rooms", "baths", "floor", "guaranteed", "condition_band",
               "energy_class", "floor_band", "lift", "address"]


def clean_listings(listings: DataFrame) -> DataFrame:
    """One typed row per raw card: prices, auction flag, discount, area, price per m², floor, street phrase."""
    price = tx.parse_price("price_raw")
    area = tx.parse_area("area_raw")
    return tx.with_street_phrase(listings).select(
        "card_id", "url", "fetched_at", "search_url",
        price.alias("price"),
        tx.parse_price("old_price_raw").alias("old_price"),
        tx.auction_flag("price_raw").alias("auction"),
        tx.parse_discount("discount_raw").alias("discount"),
        area.alias("area"),
        F.try_divide(price, area).alias("price_per_sqm"),
        tx.strip_space("rooms_raw").alias("rooms"),
        tx.strip_space("baths_raw").alias("baths"),
        tx.recode_floor("floor_raw").alias("floor"),
        "guaranteed", "condition_band", "energy_class", "floor_band", "lift",
        "address",
    )


def street_phrases(listings: DataFrame) -> DataFrame:
    """card_id and the street phrase extracted from the title."""
    return tx.with_street_phrase(listings.select("card_id", "title")).select("card_id", "address")


def address_keys(listings: DataFrame) -> DataFrame:
    """card_id and the order-free token key of the street phrase."""
    return street_phrases(listings).select("card_id", tx.address_key("address").alias("key"))


def split_street_numbers(listings: DataFrame) -> DataFrame:
    """Street name without digits and house number, for cards with a street phrase."""
    phrased = materialize(street_phrases(listings)).where(F.col("address").isNotNull())
    return phrased.select("card_id", tx.street_name("address").alias("street"),
                          tx.street_number("address").alias("number"))


def current_state(listings: DataFrame) -> DataFrame:
    """One row per url: its newest card, first/last seen, times seen and whether the price changed.

    A single hash aggregation on url: the newest card is ``max_by`` on (fetched_at, card_id),
    so a late row with an older fetch time never replaces a newer one, and the result does not
    depend on input order or on how the input was split.
    """
    cleaned_price = tx.parse_price("price_raw")
    card = F.struct("fetched_at", "card_id", "price_raw", "title", "area_raw")
    agg = listings.groupBy("url").agg(
        F.max(card).alias("cur"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("times_seen"),
        (F.count_distinct(cleaned_price) > 1).alias("price_changed"),
    )
    return agg.select("url", F.col("cur.card_id").alias("card_id"), F.col("cur.fetched_at").alias("fetched_at"),
                      "first_seen", "last_seen", "times_seen", "price_changed",
                      F.col("cur.price_raw").alias("price_raw"), F.col("cur.title").alias("title"),
                      F.col("cur.area_raw").alias("area_raw"))


def newest_card_ids(listings: DataFrame) -> DataFrame:
    """card_id of the newest card of each url (greatest fetched_at, then card_id)."""
    return (listings.groupBy("url").agg(F.max(F.struct("fetched_at", "card_id")).alias("cur"))
            .select(F.col("cur.card_id").alias("card_id")))


def first_by_order(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """First row per key by an explicit unique order column."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def state_of(cards: DataFrame) -> DataFrame:
    """Mergeable per-url state of raw cards: newest card, first/last seen, merged card ids, price range."""
    price = tx.parse_price("price_raw")
    return cards.groupBy("url").agg(
        F.max(F.struct("fetched_at", "card_id", "price_raw", "title", "area_raw")).alias("cur"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.collect_set("card_id").alias("card_ids"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"))


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two per-url states; the merge is associative, commutative and idempotent."""
    both = a.unionByName(b)
    return both.groupBy("url").agg(
        F.max("cur").alias("cur"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("card_ids"))).alias("card_ids"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))


def state_view(state: DataFrame) -> DataFrame:
    """The current-state rows of a per-url state."""
    return state.select("url", F.col("cur.card_id").alias("card_id"), F.col("cur.fetched_at").alias("fetched_at"),
                        "first_seen", "last_seen", F.size("card_ids").cast("long").alias("times_seen"),
                        F.coalesce(F.col("min_price") != F.col("max_price"), F.lit(False)).alias("price_changed"),
                        F.col("cur.price_raw").alias("price_raw"), F.col("cur.title").alias("title"),
                        F.col("cur.area_raw").alias("area_raw"))


def price_periods(cleaned: DataFrame) -> DataFrame:
    """Periods of unchanged asking price per url, by fetch time; cards without a price don't count."""
    by_time = Window.partitionBy("url").orderBy("fetched_at", "card_id")
    priced = cleaned.where(F.col("price").isNotNull()).select("url", "fetched_at", "card_id", "price")
    changed = priced.withColumn("changed", F.coalesce(F.col("price") != F.lag("price").over(by_time), F.lit(True)).cast("int"))
    periods = changed.withColumn("period_no", F.sum("changed").over(by_time).cast("int")).groupBy("url", "period_no").agg(
        F.min("price").alias("price"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_cards"))
    by_period = Window.partitionBy("url").orderBy("period_no")
    change = 100 * (F.try_divide("price", F.lag("price").over(by_period)) - 1)
    return periods.select("url", "period_no", "price", "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"),
                          "n_cards", change.alias("change_pct"))
