"""Near-duplicate documents by SimHash, with pivot distance tables.

Fingerprints that differ in a few bits are found in three steps. Candidates share a group of
bits: of ``max_bits + 1`` groups at least one is equal in both. Within a bucket of candidates,
each fingerprint has a table of its Hamming distances to fixed reference fingerprints
(pivots); by the triangle inequality two tables of a near pair differ by ``max_bits`` at most
in every coordinate, which discards nearly all others. The survivors are compared bit by bit.

Equal fingerprints count once, so a group of copies costs as much as one document. A bucket
with too many different fingerprints is split by the same rule on the bits that it leaves
open, until it is small; no pair is lost. A bucket gives links to one root, not all pairs.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ROW, keep_rows, map_texts, placed, prepare_python, sized, stored, table, with_rows

#: Fingerprints that one task compares with each other at most.
BUCKET_ROWS = 1024
#: About how many fingerprints of all its buckets a task holds distance tables for at once.
COMPARED_ROWS = 1 << 16
PIVOTS = 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A bit is 1 if it is
    set in over half the shingles' XXH64; repeated shingles count each time.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) in place of ``text``."""
    return map_texts(docs, lambda texts: [[fingerprint(t, shingle_words) for t in texts.cast("binary").to_pylist()]],
                     "fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _narrowed(mask: int, parts: int) -> list[int]:
    """``mask`` with one more group of bits each: those that it leaves open, in ``parts`` groups."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def link_buckets(buckets: list, max_bits: int):
    """Links (member, root) that connect what lies within ``max_bits`` in each list of fingerprints."""
    import numpy as np

    sizes = np.array([len(b) for b in buckets])
    values = np.concatenate([np.asarray(b, np.int64) for b in buckets]).view(np.uint64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    pivots = np.random.default_rng(1).integers(0, ALL_BITS, PIVOTS, np.uint64, endpoint=True)
    tables = np.bitwise_count(values[:, None] ^ pivots).astype(np.int8)
    root, at, left, right = np.arange(len(values)), np.arange(len(values)), [], []
    for step in range(1, int(sizes.max())):
        at = at[at + step < ends[at]]
        near = at[np.abs(tables[at] - tables[at + step]).max(1) <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    left, right = np.concatenate(left), np.concatenate(right)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked].view(np.int64), values[root[linked]].view(np.int64)


def near_links(prints: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has each ``fingerprint`` once. Pairs that other links connect may have none.
    """
    spark = prints.sparkSession
    prepare_python(spark)

    def link(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            buckets = batch.column("prints")
            part = buckets.offsets.to_numpy()[:-1] // COMPARED_ROWS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(buckets)]
            for start, stop in zip(cuts, cuts[1:]):
                a, b = link_buckets(buckets.slice(start, stop - start).to_pylist(), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    masks, open_rows, found = [0], prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), None
    while masks:
        finer = {m: _narrowed(m, max_bits + 1) for m in masks}
        split = spark.createDataFrame([(_signed(m), _signed(n)) for m in masks for n in finer[m]], "mask long, finer long")
        keyed = open_rows.join(F.broadcast(split), "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bits"))
        full = stored(keyed.groupBy("mask", "bits").count().filter(F.col("count") > bucket_rows), "buckets")
        masks = [r.mask % (1 << 64) for r in full.select("mask").distinct().collect()]
        small = keyed.join(sized(full.select("mask", "bits")), ["mask", "bits"], "left_anti") if masks else keyed
        links = (small.groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("prints"))
                 .filter(F.size("prints") > 1).select("prints").mapInArrow(link, "a long, b long"))
        found = links if found is None else found.union(links)
        if masks:
            open_rows = stored(keyed.join(sized(full.select("mask", "bits")), ["mask", "bits"], "left_semi")
                               .select("fingerprint", "mask"), "open")
    return found.distinct()


def _rank(column: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(turn)).alias("rank"), F.col(column).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """``id``, ``root`` for each end of the links ``a``, ``b``; equal roots are connected.

    In each turn every node joins the neighbour that comes first in a random order, then the
    joined nodes act as one. That leaves a fraction of the nodes, so long chains take few turns.
    """
    edges, roots = stored(links.select("a", "b"), "links"), None
    for turn in count():
        if edges.isEmpty():
            break
        ends = edges.union(edges.select("b", "a"))
        first = ends.groupBy("a").agg(F.min(_rank("b", turn)).alias("n"))
        joined = stored(first.select(F.col("a").alias("id"), F.least(_rank("a", turn), "n")["id"].alias("to")), "joined")
        if roots is None:
            roots = joined.select("id", F.col("to").alias("root"))
        else:
            roots = stored(roots.join(joined.withColumnRenamed("id", "root"), "root", "left")
                           .select("id", F.coalesce("to", "root").alias("root")), "roots")
        edges = stored(edges.join(joined.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                       .join(joined.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
                       .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` differing bits at most.

    ``docs`` needs ``doc_id`` and ``text``. Returns for each row its position, ``doc_id``,
    ``fingerprint`` (long), ``component_id`` (the smallest doc_id of its group) and ``first``,
    true for one row of each group: that of the smallest doc_id. A null or empty text has
    fingerprint 0 and is linked like any other; a null doc_id comes after all others.
    """
    prints = stored(fingerprints(with_rows(docs, "doc_id", "text"), shingle_words), "fingerprints")
    head = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *ROW)
    heads = stored(prints.groupBy("fingerprint").agg(F.min(head).alias("head")), "heads")
    roots = components(near_links(heads, max_bits))
    rooted = heads.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "head", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "rooted")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("head").alias("least")), "root").select("fingerprint", "least")
    same_row = (F.col("least.row_file") == F.col("row_file")) & (F.col("least.row_no") == F.col("row_no"))
    return prints.join(groups, "fingerprint").select(
        *ROW, "doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"), same_row.alias("first"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    docs = placed(docs)
    groups = near_duplicates(docs, shingle_words, max_bits)
    return keep_rows(docs, groups.filter("first"), keep=True)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the smallest doc_id that it is linked to."""
    return near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
