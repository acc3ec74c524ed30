"""Dashboard jobs: profiles, cross-filters and table views over listing cards and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import listings, profile
from tidewater.sources import files
from tidewater.sources.tables import Tables

CATEGORICAL_CARD_COLUMNS = ["rooms_raw", "baths_raw", "floor_raw", "condition_band", "energy_class", "guaranteed"]
COUNT_MEASURES = ["total_cases", "deaths", "hospitalized"]


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return listings.clean_listings(Tables(spark, root).listings)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(Tables(spark, root).listings, CATEGORICAL_CARD_COLUMNS)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.numeric_summary(Tables(spark, root).daily_counts, COUNT_MEASURES)


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_cardinality(Tables(spark, root).listings)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_column_profile(Tables(spark, root).listings)


def price_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return profile.histogram(_cleaned(spark, root), "price_per_sqm", bins)


def crossfilter_counts(spark: SparkSession, root: str, area=(50, 100), price=(150000, 400000)) -> DataFrame:
    """Floor counts among cards inside an area and price box."""
    inside = profile.range_filter(_cleaned(spark, root), {"area": area, "price": price})
    return inside.groupBy("floor").agg(F.count(F.lit(1)).alias("n"))


def crossfilter_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of price, area and price per m² for every category that a dashboard user can select."""
    return profile.category_histograms(_cleaned(spark, root), ["floor", "rooms", "condition_band", "energy_class"],
                                       ["price", "area", "price_per_sqm"])


def filtered_shape(spark: SparkSession, root: str, total_cases=(100, 10000), deaths=(0, 500)) -> DataFrame:
    """Row and column counts of the daily counts inside an inclusive two-column range."""
    counts = Tables(spark, root).daily_counts
    inside = profile.range_filter(counts, {"total_cases": total_cases, "deaths": deaths})
    return inside.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(counts.columns)).alias("n_columns"))


def paged_browse(spark: SparkSession, root: str, page: int = 3, size: int = 10) -> DataFrame:
    """One page of priced, non-auction cards ordered by price per m², area and id."""
    rows = _cleaned(spark, root).where(F.col("price").isNotNull() & (F.col("auction") == "no_asta"))
    order = [F.col("price_per_sqm").asc_nulls_last(), F.col("area").desc_nulls_last(), F.col("card_id").asc()]
    return profile.page_of(rows, order, page, size).select("pos", "card_id", "price", "area", "price_per_sqm")


def approx_label_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of price per m² per condition band, within 1/accuracy of the exact rank."""
    rows = _cleaned(spark, root).where(F.col("price_per_sqm").isNotNull())
    q = F.percentile_approx("price_per_sqm", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("condition_band").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "condition_band", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def type_narrowing(spark: SparkSession, root: str) -> DataFrame:
    return profile.narrow_types(_cleaned(spark, root), ["price", "old_price", "discount", "area", "price_per_sqm"])


def first_seen_codes(spark: SparkSession, root: str) -> DataFrame:
    cols = ["rooms", "baths", "floor", "auction", "condition_band", "energy_class", "floor_band"]
    return profile.first_seen_codes(_cleaned(spark, root), cols, "card_id")


def quantile_box_trim(spark: SparkSession, root: str) -> DataFrame:
    rows = _cleaned(spark, root).where(F.col("price").isNotNull() & F.col("area").isNotNull()) \
        .select("card_id", "price", "area")
    return profile.quantile_box(rows, ["price", "area"])


# ---------------------------------------------------------------- uploads

ROLE_TYPES = {"number": T.DoubleType(), "date": T.TimestampNTZType(), "id": T.LongType()}


def role_schema(columns: list[str], roles: dict[str, str]) -> T.StructType:
    """Schema of an uploaded file from its header and a (column → role) table; unknown names are rejected."""
    unknown = sorted(set(roles) - set(columns))
    if unknown:
        raise ValueError(f"role table names unknown columns: {unknown}")
    return T.StructType([T.StructField(c, ROLE_TYPES.get(roles.get(c, "string"), T.StringType())) for c in columns])


def profile_upload(spark: SparkSession, path: str, roles: DataFrame, store_dir: str | None = None
                   ) -> tuple[DataFrame, dict]:
    """Read an uploaded delimited file typed by its role table and summarise its number columns.

    Returns the numeric summary and the shape (rows, columns). With ``store_dir`` the typed
    upload and its role table are kept as Parquet for later requests.
    """
    header = spark.read.option("header", True).csv(path).columns
    role_map = {r["col_name"]: r["type"] for r in roles.collect()}
    schema = role_schema(header, role_map)
    data = files.read_delimited(spark, path, schema)
    if store_dir:
        data.write.parquet(f"{store_dir}/upload")
        roles.write.parquet(f"{store_dir}/roles")
        data = spark.read.parquet(f"{store_dir}/upload")
    numbers = [c for c in header if role_map.get(c) == "number"]
    shape = {"rows": data.count(), "columns": len(header)}
    return profile.numeric_summary(data, numbers), shape
