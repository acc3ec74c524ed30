"""What the text operators share: row identity, stored steps, sized broadcasts and text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import ship_package, work_dir

#: Rows of a table that is sent whole to every task at most; larger tables are joined by a shuffle.
BROADCAST_ROWS = 200_000

#: Text that a task works on at once, so that long texts don't pile up in memory.
SLICE_BYTES = 2 << 20

ROW = ["row_file", "row_no"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared work folder, and read from there.

    Later steps read the copy, also after an executor was lost, and Spark knows its size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count finds it small enough, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows have a position in Parquet files, else a stored copy."""
    try:
        docs.select("_metadata.file_path", "_metadata.row_index")
        return docs
    except AnalysisException:
        return stored(docs, "rows")


def with_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Columns of ``docs`` plus ``row_file`` and ``row_no``, which tell rows apart whatever they hold.

    They come from the position in the Parquet files, so every scan gives a row the same ones
    (see ``placed`` for other tables).
    """
    return placed(docs).select(*columns, F.xxhash64("_metadata.file_path").alias("row_file"),
                               F.col("_metadata.row_index").alias("row_no"))


def named_rows(docs: DataFrame, rows: DataFrame, keep: bool = True) -> DataFrame:
    """The rows of the placed table ``docs`` that ``rows`` names, or (``keep`` false) all others, each as ``row`` with its position.

    ``rows`` is packed into one number for each 64 neighbouring rows of a file, small enough to
    be sent to the texts in most cases, so that these needn't be shuffled.
    """
    block, bit = F.expr("row_no div 64").alias("block"), F.expr("CAST(row_no % 64 AS int)")
    packed = rows.select("row_file", block, F.expr("shiftleft(1L, CAST(row_no % 64 AS int))").alias("bit"))
    packed = stored(packed.groupBy("row_file", "block").agg(F.bit_or("bit").alias("bits")), "kept-rows")
    found = with_rows(docs, F.struct("*").alias("row")).select("row", "row_file", "row_no", block).join(
        sized(packed), ["row_file", "block"], "left")
    named = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return found.filter(named if keep else ~named).select("row", *ROW)


def keep_rows(docs: DataFrame, rows: DataFrame, keep: bool) -> DataFrame:
    """The placed table ``docs`` with only the rows that ``rows`` names, or (``keep`` false) without them."""
    return named_rows(docs, rows, keep).select("row.*")


def prepare_python(spark: SparkSession) -> None:
    """Ship the package, and have Spark hand texts to Python in batches of about ``SLICE_BYTES``.

    By default a batch may hold 64 MB, of which the executor and Python each keep a copy or two.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def map_texts(df: DataFrame, compute: Callable[[pa.StringArray], Sequence], added: str) -> DataFrame:
    """Replace the column ``text`` of ``df`` by the columns ``added`` (names and types as DDL).

    ``compute`` takes an Arrow array of texts and returns a list or Arrow array for each added
    column. The other columns pass through, but for those named like an added one.
    """
    prepare_python(df.sparkSession)
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name != "text" and f.name not in new.names]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in new]
        names = [f.name for f in kept] + [f.name for f in new]
        for batch in batches:
            for part in slices(batch):
                made = compute(part.column("text").cast(pa.string()))
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + made, names=names)

    return df.mapInArrow(run, T.StructType(kept + list(new)))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``SLICE_BYTES`` of text, or one row if that is longer."""
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def join_values(values: pa.BinaryArray, index: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Rows of ``values`` picked by ``index`` and joined: each result reaches from one of ``ends`` to the next."""
    picked = values.take(pa.array(index))
    _, offsets, data = picked.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(index) + 1] if len(index) else np.zeros(1, np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets[ends]), data or pa.py_buffer(b"")])


def words(texts: pa.StringArray, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row and where each text's words begin and end; ``lower`` lower-cases A-Z.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(pc.ascii_lower(texts) if lower else texts, ""))
    found = pc.ascii_split_whitespace(trimmed)
    ends = found.offsets.to_numpy().astype(np.int64)
    flat = found.values.slice(ends[0], ends[-1] - ends[0])
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if empty.any():  # they come out as one empty word
        flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
        ends = np.concatenate([[0], np.cumsum(np.diff(ends) - empty)])
    return flat.dictionary_encode(), ends - ends[0]


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each of ``ends`` to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
