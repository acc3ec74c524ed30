"""Uploaded delimited files that come without a schema: find every column's type and store typed tables.

A field fits a set of types. The types that a column can have are those that all its fields fit,
so one aggregation over the file, a bitwise AND for each column, decides them all, and neither the
order of the rows nor their split over tasks matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Types in order of preference, each with its bit in a field's set.
TYPES = {"bigint": 1, "double": 2, "boolean": 4, "string": 8}

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def quoted(name: str) -> Column:
    """The column with exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a UTF-8 comma-separated file with a header, as text; empty ones are null.

    Quotes enclose fields with commas, quotes (doubled) and line breaks. A file has a line with an
    odd number of quotes only if some field goes on in the next line. Only such files are read
    from end to end by one task; all others are split.
    """
    broken = not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    fields = (spark.read.option("header", True).option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
              .option("multiLine", broken).csv(path))
    return fields.select(*(F.nullif(quoted(c), F.lit("")).alias(c) for c in fields.columns))


def fitting_types(field: Column) -> Column:
    """The set of types that a field fits, as bits; null for an empty field."""
    integer = field.rlike(INTEGER) & field.try_cast("bigint").isNotNull()
    return F.when(field.isNotNull(), (
        F.when(integer, TYPES["bigint"]).otherwise(0) + F.when(field.rlike(DECIMAL), TYPES["double"]).otherwise(0)
        + F.when(F.lower(field).isin("true", "false"), TYPES["boolean"]).otherwise(0) + TYPES["string"]))


def infer_types(fields: DataFrame) -> list[tuple[str, str, int, int]]:
    """Name, type, number of rows and of nulls of each column; a column of empty fields only is a double."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(fields.columns):
        counts += [F.bit_and(fitting_types(quoted(name))).alias(f"types{i}"), F.count(quoted(name)).alias(f"filled{i}")]
    found = fields.agg(*counts).first()
    columns = []
    for i, name in enumerate(fields.columns):
        fits = found[f"types{i}"]
        kind = "double" if fits is None else next(t for t, bit in TYPES.items() if fits & bit)
        columns.append((name, kind, found["rows"], found["rows"] - found[f"filled{i}"]))
    return columns


def store_uploads(spark: SparkSession, paths: dict[str, str], store: str) -> DataFrame:
    """Store each upload (name: path) as a typed Parquet table ``store``/name, and report its columns.

    Returns ``upload``, ``column``, ``position`` from 1, ``type``, ``n_rows`` and ``n_nulls``; the
    same report is kept as the table ``_columns`` in ``store``.
    """
    report = []
    for upload, path in paths.items():
        fields = read_fields(spark, path)
        columns = infer_types(fields)
        fields.select(*(quoted(name).cast(kind).alias(name) for name, kind, _, _ in columns)).write.parquet(f"{store}/{upload}")
        report += [(upload, name, place, *rest) for place, (name, *rest) in enumerate(columns, 1)]
    spark.createDataFrame(report, "upload string, column string, position int, type string, n_rows bigint, n_nulls bigint").write.parquet(f"{store}/_columns")
    return spark.read.parquet(f"{store}/_columns")
