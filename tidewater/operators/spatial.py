"""Spatial features: place layers, radius counts and nearest places.

Points and places are turned into Earth-centred (x, y, z) km once and meet by the cubes they lie in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geo
from tidewater.operators.nearest import nearest_places
from tidewater.operators.radius import radius_counts
from tidewater.session import materialize

# Supermarket brands kept as store places, in priority order for name matching.
STORE_BRANDS = ["esselunga", "carrefour", "conad", "coop", "lidl"]

# Crime categories that get their own count column (the total covers every category).
CRIME_CATEGORIES = ["violenza-sessuale", "rapine", "furti", "omicidi", "droga", "campi-nomadi"]

# School grades and the feature column each one fills.
SCHOOL_GRADES = {
    "Scuola dell'infanzia": "dist_infanzia",
    "Scuola primaria": "dist_primaria",
    "Scuola secondaria di primo grado": "dist_secondaria_1",
    "Scuola secondaria di secondo grado": "dist_secondaria_2",
}


# ---------------------------------------------------------------- place layers

def store_points(features: DataFrame, civic: DataFrame, brands=STORE_BRANDS) -> DataFrame:
    """Supermarkets with a canonical brand; a missing point takes its street's mean coordinates."""
    raw = F.lower(F.trim(F.col("properties.brand")))
    canonical = F.coalesce(*[F.when(raw.contains(b), F.lit(b)) for b in brands], raw)
    stores = (features.where(F.col("layer") == "store")
              .select("feature_id", canonical.alias("brand"),
                      F.lower(F.trim(F.col("properties.street"))).alias("street_key"),
                      F.col("point").isNull().alias("imputed"),
                      F.col("point")[0].alias("p_lon"), F.col("point")[1].alias("p_lat"))
              .where(F.col("brand").isin(brands)))
    street_means = (civic.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
                    .groupBy(F.lower(F.concat(F.col("street_type"), F.lit(" "), F.col("street_name")))
                             .alias("street_key"))
                    .agg(F.avg("lon").alias("s_lon"), F.avg("lat").alias("s_lat")))
    out = stores.join(street_means, "street_key", "left").select(
        "feature_id", "brand",
        F.when(F.col("imputed"), F.col("s_lon")).otherwise(F.col("p_lon")).alias("lon"),
        F.when(F.col("imputed"), F.col("s_lat")).otherwise(F.col("p_lat")).alias("lat"),
        "imputed")
    return out.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def metro_stops(features: DataFrame) -> DataFrame:
    """Metro stop features flattened: name, lines, first and last line, coordinates."""
    lines = F.col("properties.lines")
    return features.where(F.col("layer") == "metro").select(
        "feature_id", F.col("properties.stop_id").alias("stop_id"), F.col("properties.name").alias("name"),
        lines.alias("lines"),
        F.substring_index(lines, ",", 1).alias("line_first"),
        F.when(F.length(lines) == 1, F.lit("")).otherwise(F.substring_index(lines, ",", -1)).alias("line_last"),
        F.col("point")[0].alias("lon"), F.col("point")[1].alias("lat"))


def park_centres(features: DataFrame, min_area: float = 10000.0, name_part: str = "PARCO") -> DataFrame:
    """Large parks with their area and the mean vertex of the outline (closing vertex included)."""
    ring = F.col("rings")[0]
    n = F.size(ring)

    def mean_of(i: int):
        return F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v[i]) / n

    parks = features.where((F.col("layer") == "park") & (F.col("properties.area_sqm") > min_area)
                           & F.col("properties.name").contains(name_part)
                           & F.col("rings").isNotNull() & (F.size("rings") > 0)
                           & ring.isNotNull() & (n > 0))
    return parks.select("feature_id", F.col("properties.name").alias("name"),
                        F.col("properties.area_sqm").alias("area_sqm"),
                        mean_of(0).alias("lon"), mean_of(1).alias("lat"))


def state_schools(features: DataFrame, school_type: str = "STATALE") -> DataFrame:
    """State schools with a point: grade and coordinates."""
    kind = F.coalesce(F.col("properties.kind"), F.col("properties.legal_status"))
    return (features.where((F.col("layer") == "school") & F.col("point").isNotNull() & (kind == school_type))
            .select("feature_id", F.col("properties.grade").alias("grade"),
                    F.col("point")[0].alias("lon"), F.col("point")[1].alias("lat")))


def incident_points(reports: DataFrame) -> DataFrame:
    """Located crime reports; gps is [lat, lon]. Repeated rows stay repeated."""
    return (reports.where(F.col("gps").isNotNull())
            .select("report_id", "category", F.col("gps")[0].alias("lat"), F.col("gps")[1].alias("lon")))


# ---------------------------------------------------------------- nearest places

def nearest_place(points: DataFrame, places: DataFrame, id_col: str, place_id: str, carry=()) -> DataFrame:
    """Nearest place to every point, with no distance limit.

    Returns id_col, dist, place_id and the ``carry`` columns of the nearest place; nulls without
    any place. Ties go to the smaller place id.
    """
    near = nearest_places(points, places, id_col, place_id, carry)
    return near.select(id_col, "near_0.dist", "near_0.place.*")


def nearest_by_category(points: DataFrame, places: DataFrame, id_col: str, place_id: str, category: str,
                        columns: dict[str, str]) -> DataFrame:
    """Distance to the nearest place of each category, one column per category.

    ``columns`` maps category value → output column; a category without places gives null.
    """
    near = nearest_places(points, places, id_col, place_id, category=category, categories=list(columns))
    return near.select(id_col, *(F.col(f"near_{i}.dist").alias(name) for i, name in enumerate(columns.values())))


def row_argmin(df: DataFrame, columns: dict[str, str], value_out: str, name_out: str) -> DataFrame:
    """Smallest non-null value among ``columns`` (column → label) and its label; the first wins ties."""
    cands = F.array(*[F.struct(F.col(c).alias("v"), F.lit(i).alias("i"), F.lit(label).alias("name"))
                      for i, (c, label) in enumerate(columns.items())])
    best = F.array_min(F.filter(cands, lambda s: s["v"].isNotNull()))
    return df.withColumn("_best", best).withColumn(value_out, F.col("_best.v")) \
        .withColumn(name_out, F.col("_best.name")).drop("_best")


def distance_to_centre(points: DataFrame, lat: float = geo.CENTRE_LAT, lon: float = geo.CENTRE_LON) -> Column:
    return geo.distance_to_fixed("lat", "lon", lat, lon)


# ---------------------------------------------------------------- features

def store_features(points: DataFrame, stores: DataFrame, id_col: str) -> DataFrame:
    """dist_<brand> for the five brands, then dist_min_store and nearest_brand."""
    cols = {b: f"dist_{b}" for b in STORE_BRANDS}
    by_brand = nearest_by_category(points, stores, id_col, "feature_id", "brand", cols)
    return row_argmin(by_brand, {f"dist_{b}": b for b in STORE_BRANDS}, "dist_min_store", "nearest_brand")


def store_counts(points: DataFrame, stores: DataFrame, id_col: str) -> DataFrame:
    return radius_counts(points, stores, id_col, {"stores_025": 0.25, "stores_05": 0.5, "stores_1": 1.0})


def metro_features(points: DataFrame, metros: DataFrame, id_col: str) -> DataFrame:
    near = nearest_place(points, metros, id_col, "feature_id", carry=("name", "lines", "line_first", "line_last"))
    return near.select(id_col, F.col("name").alias("metro_name"), F.col("lines").alias("metro_lines"),
                       "line_first", "line_last", F.col("dist").alias("dist_metro"))


def park_features(points: DataFrame, parks: DataFrame, id_col: str) -> DataFrame:
    near = nearest_place(points, parks, id_col, "feature_id", carry=("area_sqm",))
    return near.select(id_col, F.col("area_sqm").alias("park_area"), F.col("dist").alias("dist_park"))


def school_features(points: DataFrame, schools: DataFrame, id_col: str) -> DataFrame:
    return nearest_by_category(points, schools, id_col, "feature_id", "grade", SCHOOL_GRADES)


def crime_features(points: DataFrame, incidents: DataFrame, id_col: str) -> DataFrame:
    cats = {f"crimes_{c.replace('-', '_')}": c for c in CRIME_CATEGORIES}
    counts = radius_counts(points, incidents, id_col, {"crimes_all": 1.0}, strict=True,
                           category="category", categories=cats)
    return counts.select(id_col, *cats, "crimes_all")


def location_features(points: DataFrame, id_col: str, stores: DataFrame, metros: DataFrame, parks: DataFrame,
                      schools: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every location feature for points (id_col, lat, lon), one row per point.

    The nearest store of each brand, metro stop, park and school of each grade come from one
    search over all layers; store and crime counts come from one cube join each.
    """
    pts = materialize(points.select(id_col, "lat", "lon").distinct())
    none = F.lit(None).cast("string")
    layers = [
        stores.select("feature_id", F.concat(F.lit("store:"), F.col("brand")).alias("cat"), "lat", "lon",
                      none.alias("name"), none.alias("lines"), F.lit(None).cast("double").alias("area_sqm")),
        metros.select("feature_id", F.lit("metro").alias("cat"), "lat", "lon", "name", "lines",
                      F.lit(None).cast("double").alias("area_sqm")),
        parks.select("feature_id", F.lit("park").alias("cat"), "lat", "lon", "name", none.alias("lines"),
                     "area_sqm"),
        schools.select("feature_id", F.concat(F.lit("school:"), F.col("grade")).alias("cat"), "lat", "lon",
                       none.alias("name"), none.alias("lines"), F.lit(None).cast("double").alias("area_sqm")),
    ]
    places = materialize(reduce(DataFrame.unionByName, layers))
    cats = ([f"store:{b}" for b in STORE_BRANDS] + ["metro", "park"]
            + [f"school:{g}" for g in SCHOOL_GRADES])
    near = nearest_places(pts, places, id_col, "feature_id", ("name", "lines", "area_sqm"), "cat", cats)

    def pick(cat: str, col: str) -> Column:
        return F.col(f"near_{cats.index(cat)}.{col}")

    wide = near.select(
        id_col, *[pick(f"store:{b}", "dist").alias(f"dist_{b}") for b in STORE_BRANDS],
        pick("metro", "place.name").alias("metro_name"), pick("metro", "place.lines").alias("metro_lines"),
        pick("metro", "dist").alias("dist_metro"),
        pick("park", "place.area_sqm").alias("park_area"), pick("park", "dist").alias("dist_park"),
        pick("school:Scuola secondaria di secondo grado", "dist").alias("dist_school"))
    wide = row_argmin(wide, {f"dist_{b}": b for b in STORE_BRANDS}, "dist_min_store", "nearest_brand")
    parts = [
        wide,
        store_counts(pts, stores, id_col),
        crime_features(pts, incidents, id_col),
        pts.select(id_col, distance_to_centre(pts).alias("dist_centre")),
    ]
    return reduce(lambda a, b: a.join(b, id_col, "left"), parts)
