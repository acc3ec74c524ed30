"""Declared schemas of the collected tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps every job's input
types fixed, lets the Parquet reader prune columns and push filters, and makes a
misnamed or retyped column fail loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, F, NTZ = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.FloatType(), T.TimestampNTZType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROPERTIES = _schema(("sector", S), ("brand", S), ("street", S), ("stop_id", S), ("name", S),
                     ("lines", S), ("area_sqm", D), ("grade", S), ("kind", S), ("legal_status", S))

SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(
        ("card_id", L), ("fetched_at", NTZ), ("page_no", I), ("search_url", S), ("ownership", S),
        ("condition_band", S), ("energy_class", S), ("floor_band", S), ("lift", S), ("price_raw", S),
        ("old_price_raw", S), ("discount_raw", S), ("rooms_raw", S), ("area_raw", S), ("baths_raw", S),
        ("floor_raw", S), ("guaranteed", S), ("title", S), ("url", S), ("image_url", S)),
    "web_pages": _schema(("page_id", L), ("url", S), ("kind", S), ("fetched_at", NTZ),
                         ("http_status", I), ("html", S)),
    "civic_numbers": _schema(
        ("civic_id", L), ("residential", S), ("municipio", I), ("zone_id", I), ("zone_name", S),
        ("street_type", S), ("number_full", S), ("street_name", S), ("lon", D), ("lat", D)),
    "map_features": _schema(("feature_id", L), ("layer", S), ("properties", PROPERTIES),
                            ("point", T.ArrayType(D)),
                            ("rings", T.ArrayType(T.ArrayType(T.ArrayType(D))))),
    "incident_reports": _schema(("report_id", L), ("category", S), ("title", S), ("published_at", NTZ),
                                ("gps", T.ArrayType(D)), ("source_url", S)),
    "daily_counts": _schema(("reported_at", NTZ), ("country", S), ("region_name", S), ("area_id", L),
                            ("area_name", S), ("total_cases", L), ("deaths", L), ("hospitalized", L)),
    "league_ballots": _schema(("ballot_id", L), ("league", S), ("page_no", I), ("team_name", S),
                              ("picks", T.ArrayType(S)), ("scraped_at", NTZ)),
    "league_items": _schema(("item_path", S), ("display_name", S), ("cost", I), ("points", I)),
    "photo_faces": _schema(("photo_id", L), ("path", S), ("modified_at", NTZ), ("face_no", I),
                           ("vector", T.ArrayType(F)), ("status", S)),
    "reference_faces": _schema(("photo_id", L), ("path", S), ("face_no", I), ("vector", T.ArrayType(F))),
    "posts": _schema(("post_id", L), ("posted_at", NTZ), ("author", S), ("text", S), ("sentiment", I)),
    "token_scores": _schema(("doc_id", L), ("layer", I), ("tokens", T.ArrayType(S)),
                            ("scores", T.ArrayType(D)), ("token_types", T.ArrayType(I)),
                            ("grads", T.ArrayType(T.ArrayType(F)))),
    "saved_searches": _schema(("search_id", L), ("saved_at", NTZ), ("base_url", S), ("price_max", I), ("area_min", I),
                              ("area_max", I), ("rooms_min", I), ("no_auction", T.BooleanType()), ("zones", T.ArrayType(S))),
    "search_filters": _schema(("search_id", L), ("position", I), ("param", S), ("value", I), ("label", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one collected table from ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the collected tables under one folder: ``Tables(spark, root).listings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
