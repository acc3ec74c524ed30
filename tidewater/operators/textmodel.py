"""Text model data work: cleaning, length profile, stratified split, encoding, metrics, attributions.

Per-row work uses native string and higher-order array functions. Ordered numbering (the
vocabulary ids, the seeded split ranks) is done with range partitions and per-partition
offsets, never by moving a whole column into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.operators.vectors import sequential_index

SPECIAL_TOKENS = ["[CLS]", "[CLR]", "[SEP]"]
PAD, START, END, FIRST_ID = 0, 2, 3, 4


def clean_posts(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", tx.clean_social_text("text").alias("clean"))


def binary_label(sentiment: str = "sentiment"):
    return F.when(F.col(sentiment) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def labelled(posts: DataFrame) -> DataFrame:
    """Posts with non-empty clean text and a 0/1 label."""
    return (posts.select("post_id", tx.clean_social_text("text").alias("clean"), binary_label().alias("label"))
            .where(F.col("clean").isNotNull() & (F.col("clean") != "")))


def stratified_split(rows: DataFrame, label: str = "label", keep: float = 0.625, train: float = 0.8,
                     seed: int = 42, key: str = "post_id", buckets: int = 1024) -> DataFrame:
    """Keep exactly floor(keep·n) rows of each class, then exactly floor(train·k) of them for training.

    Rows are ranked within their class by a seeded hash. The ranking is computed per
    (class, hash bucket) with bucket offsets, so no class is ever sorted in one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    with_h = rows.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = with_h.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    cls = Window.partitionBy(label).orderBy("_b")
    offsets = sizes.select(label, "_b", (F.sum("_n").over(cls) - F.col("_n")).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(label)).alias("_total"))
    local = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    ranked = with_h.withColumn("_local", local).join(offsets, [label, "_b"])
    rank = F.col("_off") + F.col("_local")
    k = F.floor(F.col("_total") * F.lit(keep))
    k_train = F.floor(k * F.lit(train))
    return (ranked.where(rank <= k)
            .select(key, label, F.when(rank <= k_train, F.lit("train")).otherwise(F.lit("test")).alias("part")))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Mean cross-entropy of two logits against the label, and accuracy in percent (ties pick index 0)."""
    l0, l1 = F.col("logit_0"), F.col("logit_1")
    m = F.greatest(l0, l1)
    lse = m + F.log(F.exp(l0 - m) + F.exp(l1 - m))
    ce = lse - F.when(F.col("label") == 1, l1).otherwise(l0)
    pred = F.when(l1 > l0, F.lit(1)).otherwise(F.lit(0))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(ce).alias("cross_entropy"),
                      (F.lit(100.0) * F.avg((pred == F.col("label")).cast("double"))).alias("accuracy"))


def tokens_of(clean: str = "clean"):
    return F.filter(F.split(F.lower(F.col(clean)), r"(?U)\s+"), lambda t: t != F.lit(""))


def build_vocabulary(cleaned: DataFrame) -> DataFrame:
    """Distinct lower-cased tokens over all texts, ids 4, 5, … in code-point order."""
    toks = cleaned.where(F.col("clean").isNotNull()).select(F.explode(tokens_of()).alias("token")).distinct()
    return sequential_index(toks, "token", "_i").select("token", (F.col("_i") + FIRST_ID).cast("int").alias("id"))


def encode(cleaned: DataFrame, vocabulary: DataFrame, max_len: int = 150) -> DataFrame:
    """Token ids with start and end markers, cut and padded to ``max_len``, and the attention mask."""
    body = max_len - 2
    rows = cleaned.where(F.col("clean").isNotNull()).select("post_id", tokens_of().alias("toks"))
    pieces = rows.select("post_id", F.size("toks").alias("n_tokens"),
                         F.posexplode_outer(F.slice("toks", 1, body)).alias("pos", "token"))
    ided = pieces.join(vocabulary, "token", "left")
    grouped = ided.groupBy("post_id", "n_tokens").agg(
        F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "id")))).alias("p"))
    ids = F.concat(F.array(F.lit(START)), F.transform("p", lambda s: s["id"]), F.array(F.lit(END)))
    padded = F.concat(ids, F.array_repeat(F.lit(PAD), F.lit(max_len) - F.size(ids)))
    return grouped.select("post_id", padded.alias("ids"), F.col("n_tokens").cast("int")).select(
        "post_id", "ids", F.transform("ids", lambda i: F.when(i != PAD, 1).otherwise(0)).alias("mask"), "n_tokens")


def head_per_class(rows: DataFrame, n: int = 500, long_n: int = 3, long_chars: int = 50) -> DataFrame:
    """First ``n`` rows per class, and first ``long_n`` per class among texts longer than ``long_chars``."""
    w = Window.partitionBy("label").orderBy("post_id")
    head = rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n) \
        .select(F.lit("head").alias("subset"), "post_id", "label", F.col("pos").cast("int"))
    long = rows.where(F.length("clean") > long_chars).withColumn("pos", F.row_number().over(w)) \
        .where(F.col("pos") <= long_n).select(F.lit("long").alias("subset"), "post_id", "label",
                                              F.col("pos").cast("int"))
    return head.unionByName(long)


def merge_subwords(scores: DataFrame) -> DataFrame:
    """Word pieces merged into words: '##' pieces join the word before; specials dropped; mean score."""
    z = F.arrays_zip(F.col("tokens").alias("tok"), F.col("scores").alias("score"), F.col("token_types").alias("tt"))
    pieces = scores.select("doc_id", F.posexplode(z).alias("pos", "z")).select(
        "doc_id", "pos", F.col("z.tok").alias("tok"), F.col("z.score").alias("score"), F.col("z.tt").alias("tt"))
    kept = pieces.where(~F.col("tok").isin(SPECIAL_TOKENS) | F.col("tok").isNull())
    w = Window.partitionBy("doc_id").orderBy("pos")
    is_piece = F.coalesce(F.col("tok").startswith("##"), F.lit(False))
    starts = F.when(~is_piece | (F.row_number().over(w) == 1), 1).otherwise(0)
    numbered = kept.withColumn("_start", starts).withColumn(
        "word_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    text = F.when(is_piece, F.substring(F.col("tok"), 3, 1 << 30)).otherwise(F.col("tok"))
    words = numbered.withColumn("piece", text).groupBy("doc_id", "word_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", "piece", "tt"))).alias("ps"), F.avg("score").alias("score"))
    return words.select("doc_id", "word_no", F.array_join(F.transform("ps", lambda p: p["piece"]), "").alias("word"),
                        "score", F.col("ps")[0]["tt"].alias("token_type"))


def saliency(scores: DataFrame) -> DataFrame:
    """Per token: length of its gradient vector and that length over the longest in its document."""
    norms = F.transform("grads", lambda g: F.sqrt(F.aggregate(g, F.lit(0.0), lambda a, x: a + x.cast("double") * x)))
    rows = scores.select("doc_id", "tokens", norms.alias("norms"))
    rows = rows.withColumn("mx", F.array_max("norms"))
    z = F.arrays_zip(F.col("tokens").alias("token"), F.col("norms").alias("norm"))
    out = rows.select("doc_id", "mx", F.posexplode(z).alias("pos", "z"))
    sal = F.when(F.col("mx") > 0, F.col("z.norm") / F.col("mx")).otherwise(F.lit(0.0))
    return out.select("doc_id", F.col("pos").cast("int"), F.col("z.token").alias("token"),
                      F.col("z.norm").alias("norm"), sal.alias("saliency"))


def hidden_states(scores: DataFrame, size: int) -> DataFrame:
    """One vector per document and layer: the mean of its tokens' gradient vectors.

    Tokens without ``size`` values are skipped, and documents without any other token.
    """
    usable = F.filter("grads", lambda g: (F.size(g) == size) & ~F.exists(g, lambda x: x.isNull()))
    rows = scores.select("doc_id", "layer", usable.alias("usable")).where(F.size("usable") > 0)
    mean = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.aggregate(
        "usable", F.lit(0.0), lambda total, g: total + F.get(g, i), lambda total: total / F.size("usable")))
    return rows.select("doc_id", "layer", mean.alias("vector"))
