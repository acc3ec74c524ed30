"""Benchmark items that stand inside training documents, by containment of their word shingles.

Whole-document MinHash can't see a short item in a long document, so the search keeps to the
items' side. Items are partitioned by size. In each partition an item's MinHash sketch is its k
least shingle hashes, with k large enough that a document which holds the required share of the
item must hold one of them. A document's own sketch is every hash up to the highest in those of
the items, so it grows with the document and no item is missed. Candidates are verified by the
exact share of the item's shingles that the document contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ROW, keep_rows, placed, sized, stored, table, with_rows

SHINGLE_WORDS = 5
CONTAINED = 0.8

WORD = [f"w{i}" for i in range(SHINGLE_WORDS)]


def shingles(texts: DataFrame, *keys: str | Column, lengths: list[int] | None = None) -> DataFrame:
    """``keys`` and one row of words ``w0``, ``w1``, ... for each shingle of ``text``.

    Words are runs of letters and digits in lower case. Shingles have each of ``lengths`` in
    words, five at most, and are filled up with empty words. Without ``lengths`` a text has
    shingles of five words, or is one whole shingle if it is shorter.
    """
    split = texts.select(*keys, F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "").alias("words"))
    names = [c for c in split.columns if c != "words"]
    shifted = [F.expr(f"slice(words, {i + 1}, size(words))").alias(w) for i, w in enumerate(WORD)]
    length = F.lit(lengths[0]) if lengths else F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    if lengths:
        split = split.filter(F.size("words") >= min(lengths))
    rows = split.select(*names, length.alias("length"), F.explode(F.arrays_zip(*shifted)).alias("s"))
    if lengths and len(lengths) > 1:
        rows = rows.select(*names, F.explode(F.lit(lengths)).alias("length"), "s")
    last = F.coalesce(*[F.when(F.col("length") == i + 1, F.col(f"s.{w}")) for i, w in enumerate(WORD)])
    return rows.filter(last.isNotNull()).select(
        *names, *[F.when(F.col("length") > i, F.col(f"s.{w}")).otherwise("").alias(w) for i, w in enumerate(WORD)])


def sketches(items: DataFrame, contained: float) -> DataFrame:
    """``hash`` of the sketches of all items, from ``item_id`` and the distinct shingles ``w0``, ``w1``, ..."""
    share = F.lit(str(contained)).cast("decimal(9,6)")
    hashed = items.groupBy("item_id").agg(F.sort_array(F.collect_set(F.xxhash64(*WORD))).alias("hashes"))
    # Partitions end at powers of two; what the largest size of one needs is enough for the others.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes")))).cast("int")
    needed = largest - F.ceil(share * largest) + 1
    return hashed.select(F.explode(F.slice("hashes", F.lit(1), needed.cast("int"))).alias("hash")).distinct()


def find_items(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds the share ``contained`` or more.

    Returns the document's position and ``doc_id``, ``item_id`` and ``containment``. Items of fewer
    than five words are found where all their words stand in a row; items without a word are never
    found; rows that share an item_id are one item.
    """
    items = stored(shingles(benchmark, "item_id").distinct(), "items")
    filled = F.size(F.array_remove(F.array(*WORD), ""))
    lengths = sorted(r[0] for r in items.select(filled).distinct().collect()) or [SHINGLE_WORDS]  # five numbers at most
    sketch = stored(sketches(items, contained), "sketches")
    highest = sketch.agg(F.max("hash")).first()[0]
    if highest is None:
        highest = -(1 << 63)
    docs = with_rows(docs, "doc_id", "text")
    own = shingles(docs, *ROW, lengths=lengths).select(*ROW, F.xxhash64(*WORD).alias("hash")).filter(F.col("hash") <= highest)
    candidates = stored(own.join(sized(sketch), "hash", "left_semi").select(*ROW).distinct(), "candidates")
    found = shingles(docs.join(sized(candidates), ROW, "left_semi"), *ROW, "doc_id", lengths=lengths)
    held = found.join(sized(items), WORD).groupBy(*ROW, "doc_id", "item_id", *WORD).agg(F.lit(1).alias("one"))
    held = held.groupBy(*ROW, "doc_id", "item_id").agg(F.count("*").alias("held"))
    sizes = items.groupBy("item_id").agg(F.count("*").alias("size"))
    return held.join(sized(sizes), held["item_id"].eqNullSafe(sizes["item_id"])).drop(sizes["item_id"]).withColumn(
        "containment", F.col("held") / F.col("size")).filter(F.col("containment") >= contained).drop("held", "size")


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    docs = placed(docs)
    return keep_rows(docs, find_items(docs, benchmark).select(*ROW).distinct(), keep=False)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds at least four fifths of."""
    return find_items(table(spark, root, "documents"), table(spark, root, "benchmark")).select("doc_id", "item_id", "containment")
