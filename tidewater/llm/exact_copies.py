"""Exact duplicates by sorting the texts themselves.

Texts with white space in normal form are dealt to range partitions between sampled splitters and
sorted there by Spark's external sort, so equal texts lie side by side; each is compared in full
with the one before it. Splitters also compare row identities, so thousands of copies of one text
spread over several partitions. A run of equal texts that reaches a partition's edge is joined with
the rest of its group by comparing the texts at the edges, of which each partition has two at most.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ROW, keep_rows, placed, prepare_python, sized, stored, table, with_rows

#: Characters of a text that decide its place first; among equal beginnings the digest does.
HEAD_CHARS = 32

RUNS = "row_file long, row_no long, doc_id long, text_sha256 string, part int, run long, edge string"


def number_runs(batches):
    """Number the runs of equal neighbouring texts; two last rows hold the texts at the partition's edges in ``edge``."""
    from pyspark import TaskContext

    part, run, first, last = TaskContext.get().partitionId(), -1, None, None
    fields = ["row_file", "row_no", "doc_id", "text_sha256"]
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        changed = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1))
        begins = pa.concat_arrays([pa.array([last is None or text[0].as_py() != last]), changed])
        runs = pc.add(pc.cumulative_sum(begins.cast(pa.int64())), run)
        run, last = runs[-1].as_py(), text[-1].as_py()
        first = text[0].as_py() if first is None else first
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(f) for f in fields), pa.repeat(pa.scalar(part, pa.int32()), len(text)), runs, pa.nulls(len(text), pa.string())],
            names=[*fields, "part", "run", "edge"])
    edges = {0: first, run: last} if first is not None else {}
    for number, text in edges.items():
        yield pa.RecordBatch.from_pylist([{"part": part, "run": number, "edge": text}], schema=pa.schema(
            [("row_file", pa.int64()), ("row_no", pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()),
             ("part", pa.int32()), ("run", pa.int64()), ("edge", pa.string())]))


def copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the length and kind of their white space.

    ``docs`` needs ``doc_id`` and ``text``. Returns for each row its position, ``doc_id``,
    ``keep_id`` (the group's smallest doc_id), ``group_size``, ``kept`` (true for one row of each
    group, that of ``keep_id``) and ``text_sha256`` of the normal form. A null text counts as
    empty; a null doc_id comes after all others; of rows with the same doc_id any one is kept.
    """
    prepare_python(docs.sparkSession)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = with_rows(docs, F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "*", F.sha2("text", 256).alias("text_sha256"), F.substring("text", 1, HEAD_CHARS).alias("head"))
    ordered = rows.repartitionByRange("head", "text_sha256", *ROW).sortWithinPartitions("head", "text_sha256", "text")
    numbered = stored(ordered.drop("head").mapInArrow(number_runs, RUNS), "runs")

    least = F.min(F.when(F.col("edge").isNull(), F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *ROW)))
    runs = stored(numbered.groupBy("part", "run").agg(
        least.alias("least"), F.count_if(F.col("edge").isNull()).alias("n"), F.max("edge").alias("edge")), "run-sizes")
    at_edges = runs.filter("edge IS NOT NULL")
    whole = at_edges.groupBy("edge").agg(F.min("least").alias("whole_least"), F.sum("n").alias("whole_n"))
    joined = stored(at_edges.join(whole, "edge").select("part", "run", "whole_least", "whole_n"), "edge-groups")
    groups = runs.join(sized(joined), ["part", "run"], "left").select(
        "part", "run", F.coalesce("whole_least", "least").alias("least"), F.coalesce("whole_n", "n").alias("group_size"))
    kept = (F.col("least.row_file") == F.col("row_file")) & (F.col("least.row_no") == F.col("row_no"))
    return numbered.filter("edge IS NULL").join(groups, ["part", "run"]).select(
        *ROW, "doc_id", F.col("least.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")


def first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    docs = placed(docs)
    return keep_rows(docs, copies(docs).filter("kept"), keep=True)


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id of its text, and whether it is the one that stays."""
    return copies(table(spark, root, "documents")).drop(*ROW)
