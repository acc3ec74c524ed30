"""Saved home searches: the pages to collect for them, and the listings that meet them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.session import materialize, spread

#: The pool of all listings, in which searches without zones look.
CITY = "*"
#: A pool's newest listings, looked at first, are about so many.
NEWEST = 500


def search_grid(searches: DataFrame, filters: DataFrame) -> DataFrame:
    """Every combination of a search's filter values, as the address to fetch and the values' labels.

    A null value means "also without this filter". Combinations are numbered and each number
    is decoded by itself, so no search's whole product is held in memory.
    """
    options = filters.groupBy("search_id", "param", "value").agg(F.min("position").alias("position"), F.max("label").alias("label"))
    params = options.groupBy("search_id", "param").agg(
        F.min("position").alias("position"), F.sort_array(F.collect_list(F.struct("value", "label"))).alias("options"))
    chosen = params.groupBy("search_id").agg(F.sort_array(F.collect_list(F.struct("position", "param", "options"))).alias("params"))
    every = searches.join(chosen, "search_id", "left").withColumn("params", F.expr("coalesce(params, filter(array(params[0]), x -> false))"))
    every = every.withColumn("sizes", F.expr("transform(params, p -> CAST(size(p.options) AS long))"))
    numbered = every.withColumn("combination", F.explode(F.expr("sequence(0L, aggregate(sizes, 1L, (a, x) -> a * x) - 1)")))
    picked = numbered.withColumn("picked", F.expr("""transform(params, (p, i) -> struct(p.param AS param,
        p.options[CAST(combination div aggregate(slice(sizes, 1, i), 1L, (a, x) -> a * x) % sizes[i] AS int)] AS option))"""))
    return picked.select("search_id", F.expr("""concat(base_url, coalesce(concat('&superficieMinima=', area_min), ''),
        coalesce(concat('&superficieMassima=', area_max), ''),
        array_join(transform(picked, x -> coalesce(concat('&', x.param, '=', x.option.value), '')), ''))""").alias("url"),
        F.expr("""transform(picked, x -> if(x.option.value IS NULL, NULL,
            coalesce(x.option.label, CAST(x.option.value AS string))))""").alias("labels"))


def _met(homes: dict[str, Column]) -> Column:
    """Whether ``homes`` meets a search; for a group of homes given by its extremes, whether one of them may."""
    return ((F.col("price_max").isNull() | (homes["lowest_price"] <= F.col("price_max")))
            & (F.col("area_min").isNull() | (homes["largest_area"] >= F.col("area_min")))
            & (F.col("area_max").isNull() | (homes["smallest_area"] <= F.col("area_max")))
            & (F.col("rooms_min").isNull() | (homes["most_rooms"] >= F.col("rooms_min")))
            & (~F.coalesce("no_auction", F.lit(False)) | homes["sold_freely"]))


def _by_age(listings: DataFrame) -> DataFrame:
    """``home``, once in the pool of its zone and once in that of the city, with its ``age``: 0 for a pool's newest
    homes, and about four times as many at each further age."""
    home = F.struct("fetched_at", "card_id", *(c for c in listings.columns if c not in ("fetched_at", "card_id")))
    pools = F.explode(F.array(F.lit(CITY), F.concat(F.lit("="), "zone_name"))).alias("pool")
    homes = listings.select(home.alias("home"), pools).where("pool IS NOT NULL")
    shares = [4.0 ** -i for i in range(12, 0, -1)]
    ages = homes.groupBy("pool").agg(F.count("*").alias("n"), F.percentile_approx(
        "home.fetched_at", [1 - s for s in shares], 50000).alias("limits"))
    limits = F.filter("limits", lambda _, i: F.col("n") * F.element_at(F.array(*map(F.lit, shares)), i + 1) >= NEWEST)
    older = F.filter("limits", lambda limit: F.coalesce(F.col("home.fetched_at") <= limit, F.lit(True)))
    return homes.join(ages.select("pool", limits.alias("limits")), "pool").select("pool", "home", F.size(older).alias("age"))


def newest_hits(listings: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest listings that meet each search, ranked, with their columns; a null criterion tests nothing.

    Searches look at the newest listings of their zones, or of the city, and only those with fewer
    than ``k`` hits go on to older ones. Older listings lie in groups of similar price and area, so
    that a search that hardly any listing meets skips most of them.
    """
    anywhere = F.coalesce(F.size("zones"), F.lit(0)) <= 0
    zones = F.transform(F.filter(F.array_distinct("zones"), lambda z: z.isNotNull()), lambda z: F.concat(F.lit("="), z))
    waiting = materialize(spread(searches.select("search_id", "price_max", "area_min", "area_max", "rooms_min", "no_auction",
                                                 F.explode(F.when(anywhere, F.array(F.lit(CITY))).otherwise(zones)).alias("pool"))))
    step = F.pow(2.0, F.col("age") - 1)
    similar = [F.when(F.col("age") > 0, F.floor(F.log2(f"home.{c}") * step)).alias(f"{c}_step") for c in ("price", "area")]
    homes = materialize(_by_age(listings).select("*", *similar))
    rooms, free = tx.leading_int("home.rooms"), F.col("home.auction") == "no_asta"
    group = ["age", "pool", "price_step", "area_step"]
    groups = materialize(homes.groupBy(*group).agg(
        F.min("home.price").alias("lowest_price"), F.max("home.area").alias("largest_area"), F.min("home.area").alias("smallest_area"),
        F.max(rooms).alias("most_rooms"), F.max(free).alias("sold_freely"),
        F.sort_array(F.collect_list(F.struct("home", rooms.alias("rooms"), free.alias("free"))), asc=False).alias("homes"))
        .withColumn("group", F.to_json(F.struct(*group))))
    extremes = ["lowest_price", "largest_area", "smallest_area", "most_rooms", "sold_freely"]
    hits = F.slice(F.filter("homes", lambda h: _met({
        "lowest_price": h["home"]["price"], "largest_area": h["home"]["area"], "smallest_area": h["home"]["area"],
        "most_rooms": h["rooms"], "sold_freely": h["free"]})), 1, k)
    found, newest = [], Window.partitionBy("search_id").orderBy(F.desc("home.fetched_at"), F.desc("home.card_id"))
    for age in range((groups.agg(F.max("age")).first()[0] or 0) + 1):
        of_age = groups.where(F.col("age") == age)
        near = waiting.join(of_age.select("pool", "group", *extremes), "pool").where(_met({c: F.col(c) for c in extremes})).drop("pool", *extremes)
        met = near.join(of_age.select("pool", "group", "homes"), "group").select("search_id", "pool", F.explode(hits).alias("hit"))
        found.append(materialize(met.select("search_id", "pool", "hit.home")))
        enough = reduce(DataFrame.unionByName, found).groupBy("search_id", "pool").count().where(F.col("count") >= k)
        waiting = materialize(waiting.join(enough, ["search_id", "pool"], "left_anti"))
        if waiting.isEmpty():
            break
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k)
    return ranked.select("search_id", "rank", "home.*")
