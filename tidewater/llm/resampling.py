"""Draw documents that resemble a target collection, by hashed word features.

Every run of words is a feature, and its CRC-32 puts it in one of a fixed number of buckets. A
bucket's gain compares how often the target and the corpus use it; a document's weight is the mean
gain of its features. Random numbers that depend on doc_id alone turn weights into scores whose
highest are a weighted draw without replacement.

The CRCs of a batch's distinct features are computed together: features of equal length form a
matrix of bytes, and each of its columns updates all their CRCs at once.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.vectors import sequential_index

from .common import ROW, keep_rows, map_texts, placed, prepare_python, slices, stored, sums, table, with_rows, words

#: Features of more bytes are rare and of many lengths, so that matrices of them would have a row or two.
MATRIX_BYTES = 64


def crc_table() -> np.ndarray:
    """What each value of a byte adds to a CRC-32 (reflected polynomial EDB88320)."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


def crcs(features: pa.Array) -> np.ndarray:
    """The unsigned CRC-32 of each of ``features``."""
    steps = crc_table()
    _, offsets, data = features.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    length, found = np.diff(offsets), np.zeros(len(features), np.uint32)
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order], prepend=-1))
    for group in np.split(order, cuts[1:]):
        size = length[group[0]] if len(group) else 0
        if size > MATRIX_BYTES:
            found[group] = [zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in group]
        elif size:
            matrix = data[offsets[group][:, None] + np.arange(size)]
            crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
            for column in matrix.T:
                crc = steps[(crc ^ column) & 0xFF] ^ crc >> 8
            found[group] = ~crc
    return found


def plain_words(texts: pa.StringArray) -> pa.StringArray:
    """``texts`` with A-Z in lower case, and a space for each ASCII character but letters and digits."""
    kept = np.full(256, ord(" "), np.uint8)
    for first, last in ("09", "az", "\x80\xff"):
        kept[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    kept[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    data = kept[np.frombuffer(data or b"", np.uint8)]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset)


def buckets_of(texts: pa.StringArray, n_buckets: int, longest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For runs of 1, 2, … ``longest`` words, the buckets of all texts' features, and where each text's begin and end."""
    coded, ends = words(plain_words(texts), lower=False)
    single = coded.dictionary_decode()
    found, borders, runs = [], [], coded
    for n in range(1, longest + 1):
        if n > 1:  # a run begins at each word that has n - 1 more after it in its text
            text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            start = np.flatnonzero(text[n - 1 :] == text[: len(text) - n + 1])
            parts = [single.take(pa.array(start + k)) for k in range(n)]
            runs = pc.binary_join_element_wise(*parts, " ").dictionary_encode()
            borders.append(np.searchsorted(text[start], np.arange(len(ends))))
        else:
            borders.append(ends)
        found.append((crcs(runs.dictionary) % n_buckets)[runs.indices.to_numpy()])
    return found, borders


def bucket_counts(docs: DataFrame, n_buckets: int, longest: int) -> np.ndarray:
    """How many features of all documents fall in each bucket."""
    prepare_python(docs.sparkSession)

    def count(batches):
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                for found in buckets_of(part.column("text").cast(pa.string()), n_buckets, longest)[0]:
                    total += np.bincount(found, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    for r in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more often the target uses it, rounded down; each bucket counts once more."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, n_buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """Columns of ``docs`` but ``text``, with ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""
    gain = gains(bucket_counts(docs, n_buckets, longest), bucket_counts(target, n_buckets, longest))

    def measure(texts):
        found, borders = buckets_of(texts, n_buckets, longest)
        n = sum(np.diff(b) for b in borders)
        total = sum(sums(gain[f], b) for f, b in zip(found, borders))
        return [pa.array(np.diff(borders[0])), pa.array(n), pa.array(total // np.maximum(n, 1))]

    return map_texts(docs, measure, "n_words long, n_features long, weight long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
         n_buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """Rank the documents drawn to resemble the texts of ``target``.

    Returns for each row its position, ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3 … for ``percent`` of the documents with ``least_words`` or more, those with
    the highest scores (ties: smaller doc_id, then any order), null for all others.
    A null text has no words; a null doc_id counts as empty in the random number and comes last.
    """
    weighed = weigh(with_rows(docs, "doc_id", "text"), target.select("text"), n_buckets, longest)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), *map(F.col, ROW)]
    ranked = sequential_index(able.select("doc_id", "score", *ROW), order, "rank").filter(F.col("rank") < drawn)
    return scored.join(ranked.select(*ROW, (F.col("rank") + 1).alias("rank")), ROW, "left").select(
        *ROW, "doc_id", "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10) -> DataFrame:
    """The documents of ``docs`` that ``draw`` picks."""
    docs = placed(docs)
    return keep_rows(docs, draw(docs, target, percent).filter("rank IS NOT NULL"), keep=True)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the texts of ``benchmark``, and its rank in a draw of a tenth."""
    return draw(table(spark, root, "documents"), table(spark, root, "benchmark")).drop(*ROW)
