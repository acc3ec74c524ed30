"""Quality rules for documents: repetition within a text, and lines that a host puts on many pages.

Lines are hashed in normal form, and for each the different documents of a host that hold it are
counted. A copied article also repeats its lines, so documents with all the same lines count once.
Lines in more documents than the limits allow are removed, and a document of which they leave too
little is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import BROADCAST_ROWS, ROW, keep_rows, map_texts, named_rows, placed, sized, stored, sums, table, with_rows, words

#: A line is frequent if at least so many different documents of a host hold it ...
LEAST_DOCUMENTS = 10
#: ... and this share of all the host's different documents.
HOST_SHARE = 0.002
#: Share of a document's words that must be left without its frequent lines.
LEFT_SHARE = 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of each text, the words in windows of three that the text has twice or more."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    start = np.flatnonzero(text[2:] == text[:-2])
    if not len(start):
        return np.zeros(len(ends) - 1, np.int64)
    codes = codes.astype(np.int64)
    size = codes.max() + 1
    _, pair = np.unique(codes[start] * size + codes[start + 1], return_inverse=True)
    key = pair * size + codes[start + 2]
    order = np.lexsort((key, text[start]))
    same = (np.diff(key[order]) == 0) & (np.diff(text[start][order]) == 0)
    twice = start[order[np.append(same, False) | np.insert(same, 0, False)]]
    marked = np.zeros(len(codes), np.int64)
    for step in range(3):
        marked[twice + step] = 1
    return sums(marked, ends)


def line_hash(words: list[bytes]) -> int:
    """Hash of a line in normal form: its words in lower case, with a space between them."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(b" ".join(words)) - (1 << 63)


def measure(texts: pa.StringArray) -> list:
    """The measures of each text, and for its distinct lines the hashes and numbers of words."""
    coded, ends = words(texts, lower=False)
    codes = coded.indices.to_numpy()
    length = pc.utf8_length(coded.dictionary.cast(pa.string())).to_numpy(zero_copy_only=False)
    chars = sums(length[codes].astype(np.int64), ends)
    symbols = pc.fill_null(pc.count_substring_regex(texts, r"[#*$%&|<>]"), 0)
    copies, hashes, sizes = [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        seen, found, n = set(), {}, 0
        for line in (text or b"").split(b"\n"):
            if parts := line.lower().split():
                n += line in seen
                seen.add(line)
                found[line_hash(parts)] = len(parts)
        copies.append(n)
        hashes.append(list(found))
        sizes.append(list(found.values()))
    return [pa.array(np.diff(ends)), pa.array(chars), symbols.cast(pa.int64()), copies, pa.array(repeated_words(codes, ends)), hashes, sizes]


def frequent_lines(docs: DataFrame) -> DataFrame:
    """``host``, ``line`` of the lines above the limits. ``docs`` has ``host`` and ``lines``, each document's distinct lines."""
    different = stored(docs.select("host", F.sort_array("lines").alias("lines")).distinct(), "different-documents")
    hosts = different.groupBy("host").agg(F.count("*").alias("n_docs"))
    counted = different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    return counted.filter(F.col("n") >= LEAST_DOCUMENTS).join(sized(hosts), "host").filter(
        F.col("n") >= HOST_SHARE * F.col("n_docs")).select("host", "line")


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """See ``judge_lines``, which also returns the frequent lines."""
    return judge_lines(docs, host)[0]


def judge_lines(docs: DataFrame, host: str) -> tuple[DataFrame, DataFrame]:
    """Measure each document and decide whether it is kept.

    Returns each row's position, ``doc_id``, the measures, ``base_failed`` (under 50 words, or
    over half of them in repeated windows of three), ``removed_words`` (in frequent lines),
    ``removed_lines`` (their hashes, null without any) and ``kept``. A null text has no words and
    fails; documents with a null host share one.
    """
    source = with_rows(docs, "doc_id", F.coalesce(F.xxhash64(host), F.lit(0)).alias("host"), "text")
    added = ", ".join(f"{m} long" for m in MEASURES) + ", lines array<long>, line_words array<long>"
    measured = stored(map_texts(source, measure, added), "measured")
    lines = measured.select(*ROW, "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x")).select(
        *ROW, "host", F.col("x.lines").alias("line"), F.col("x.line_words").alias("n_words"))
    frequent = stored(frequent_lines(measured), "frequent-lines")
    removed = lines.join(sized(frequent), ["host", "line"]).groupBy(*ROW).agg(
        F.sum("n_words").alias("removed"), F.collect_list("line").alias("removed_lines"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    enough = F.col("n_words") - F.col("removed_words") >= LEFT_SHARE * F.col("n_words")
    judged = measured.join(removed, ROW, "left").select(
        *ROW, "doc_id", *MEASURES, failed.alias("base_failed"), F.coalesce("removed", F.lit(0)).alias("removed_words"),
        "removed_lines").withColumn("kept", ~F.col("base_failed") & enough)
    return judged, frequent


def without_lines(text: str, gone: set[int]) -> str:
    """``text`` without the lines whose hashes are in ``gone``; all others stay as they are."""
    lines = text.encode().split(b"\n")
    return b"\n".join(x for x in lines if not (parts := x.lower().split()) or line_hash(parts) not in gone).decode()


def kept_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without those that the rules reject, and their texts without frequent lines.

    The frequent lines are sent to the texts. Only if they are too many, each text that has some
    is joined with its own.
    """
    docs = placed(docs)
    judged, frequent = judge_lines(docs, host)
    kept = stored(judged.filter("kept").select(*ROW, "removed_lines"), "kept-documents")
    changed = kept.filter("removed_lines IS NOT NULL")
    shorter = named_rows(docs, changed)
    lines = frequent.limit(BROADCAST_ROWS + 1).collect()
    if len(lines) <= BROADCAST_ROWS:
        by_host = {}
        for r in lines:
            by_host.setdefault(r.host, set()).add(r.line)
        sent = docs.sparkSession.sparkContext.broadcast(by_host)

        @F.pandas_udf("string")
        def cut(texts: pd.Series, hosts: pd.Series) -> pd.Series:
            return pd.Series([without_lines(t, sent.value.get(h, set())) for t, h in zip(texts, hosts)], dtype=object)

        text = cut("row.text", F.coalesce(F.xxhash64(f"row.{host}"), F.lit(0)))
    else:
        shorter = shorter.join(changed, ROW)

        @F.pandas_udf("string")
        def cut_own(texts: pd.Series, hashes: pd.Series) -> pd.Series:
            return pd.Series([without_lines(t, set(h.tolist())) for t, h in zip(texts, hashes)], dtype=object)

        text = cut_own("row.text", "removed_lines")
    shorter = shorter.select(*(text.alias(c) if c == "text" else f"row.{c}" for c in docs.columns))
    return keep_rows(docs, kept.filter("removed_lines IS NULL"), keep=True).union(shorter)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return judge(table(spark, root, "documents")).select("doc_id", *MEASURES, "base_failed", "kept")
