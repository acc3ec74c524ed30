"""Binary files of bounded size, written and read through Spark.

Spark commits them like any table, wherever its file systems reach: a task that runs twice
leaves one copy, and neither driver nor executors need a shared local folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes at which a writer ends one file and begins the next.
FILE_BYTES = 8 << 20


def write_files(contents: DataFrame, ending: bytes, path: str) -> None:
    """Write each row's ``content`` (binary), then ``ending``, as a file of its own under ``path``.

    The text writer puts a separator after each row, and a row's bytes out as they are. So what
    every file of a format ends with serves as separator.
    """
    (contents.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", ending.decode("ISO-8859-1")).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``content`` of each file under ``path``."""
    return spark.read.format("binaryFile").load(path).select("content")
