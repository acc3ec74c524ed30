"""Secrets in texts: known forms, and strings that look random to a character model.

Two Markov models, of random strings and of ordinary identifiers, give the odds of every
character after another. A long token whose mean log-likelihood ratio is high enough is taken
for a secret. Both are trained from labelled samples, and everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ROW, placed, sized, stored, table, with_rows

#: Known forms: kind, pattern, the group that must be long enough, and its least length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
#: Tokens that the character models judge.
TOKEN = ("random", r"[\w+/-]{16,}", 0, 16)
#: Mean natural log of the ratio, by transition, from which on a token counts as random.
RATIO = 0.7
#: About how many documents the ordinary identifiers are taken from, and how many random strings are made.
SAMPLE_DOCS, SAMPLE_STRINGS = 400, 5000


def labelled_samples(docs: DataFrame, seed: int = 11) -> DataFrame:
    """``sample``, ``random``: hashes in usual alphabets, and identifiers put together from the words of some texts."""
    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    words = docs.sample(share, seed).select(F.explode(F.expr(r"regexp_extract_all(text, '[A-Za-z]{2,}', 0)")).alias("a"))
    b, number = F.reverse(F.lower("a")), F.abs(F.hash("a")) % 100
    ordinary = words.select(F.explode(F.array(
        "a", F.lower("a"), F.upper("a"), F.initcap("a"), F.concat_ws("_", F.lower("a"), F.lower("a")),
        F.concat(F.lower("a"), F.initcap("a")), F.concat_ws("-", F.lower("a"), number.cast("string")))).alias("sample"), F.lit(False).alias("random"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    code = F.base64(F.unhex(digest))
    made = docs.sparkSession.range(SAMPLE_STRINGS).select(F.explode(F.array(
        digest, F.regexp_replace(code, "[=]", ""), F.translate(code, "+/=", "-_"), F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", "")))).alias("sample"),
        F.lit(True).alias("random"))
    return ordinary.union(made)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character after another, at 128 times the first's code plus the second's."""
    places = F.explode(F.sequence(F.lit(1), F.length("sample") - 1)).alias("i")
    pairs = samples.filter(F.length("sample") > 1).select("random", "sample", places).select(
        "random", F.expr("substr(sample, i, 1)").alias("a"), F.expr("substr(sample, i + 1, 1)").alias("b"))
    counts: dict = {True: {}, False: {}}
    for r in pairs.filter("ascii(a) BETWEEN 1 AND 127 AND ascii(b) BETWEEN 1 AND 127").groupBy("random", "a", "b").count().collect():
        counts[r.random][ord(r.a), ord(r.b)] = r["count"]
    return ratios(counts[True], counts[False])


def ratios(random: dict, ordinary: dict) -> list[float]:
    """The table from both models' pair counts, each with a half added for the 65 characters of a token."""
    from math import log

    def logs(counts: dict) -> list[float]:
        sums = [0] * 128
        for (a, _), n in counts.items():
            sums[a] += n
        return [log((counts.get((a, b), 0) + 0.5) / (sums[a] + 0.5 * 65)) for a in range(128) for b in range(128)]

    return [x - y for x, y in zip(logs(random), logs(ordinary))]


def _matches(kind: str, pattern: str, group: int) -> Column:
    """For each match of ``pattern`` in ``text``: the characters since the last one, its own, and the group."""
    extract = lambda number: F.regexp_extract_all("text", F.lit(pattern), F.lit(number))
    found = [F.split("text", pattern, -1).alias("gap"), extract(0).alias("found"), *[extract(group).alias("value")] * (group > 0)]
    parts = F.arrays_zip(*found)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)  # the last gap has no match after it
    each = F.transform(parts, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(
        x["found"]).alias("size"), x["value" if group else "found"].alias("value")))
    return F.when(possible(kind), each).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,size:int,value:string>>"))


def possible(kind: str) -> Column:
    """False where quick tests show that ``text`` has no match of a kind."""
    if kind == "assign":
        return F.col("text").contains("=") | F.col("text").contains(":")
    if kind == "access":
        return F.col("text").contains("AKIA")
    return F.col("long_token")  # hex strings are long tokens too


def find_secrets(docs: DataFrame, ratio_table: list[float]) -> DataFrame:
    """The secrets of each document: its position, ``doc_id`` and a row for each ``kind``, ``start``, ``end``.

    Places count characters, the end excluded. A document without secrets has one row with a
    null ``kind``. Spans of the character models (kind ``random``) may overlap those of known forms.
    """
    every = F.concat(*[_matches(kind, pattern, group) for kind, pattern, group, _ in [*FORMS, TOKEN]])
    texts = with_rows(docs, "doc_id", "text", F.col("text").rlike(r"[^ \n]{16}+").alias("long_token"))
    found = texts.select(*ROW, "doc_id", every.alias("found")).select(*ROW, "doc_id", F.explode_outer("found").alias("m")).select(*ROW, "doc_id", "m.*")
    in_order = Window.partitionBy(*ROW, "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(in_order)
    table_text = ",".join(f"{x:.4f}" for x in ratio_table)
    table_column = F.split(F.lit(table_text), ",").cast("array<double>")
    score = F.aggregate(F.sequence(F.lit(1), F.size("chars") - 1), F.lit(0.0), lambda total, i: total + F.get(
        table_column, F.ascii(F.get("chars", i - 1)) * 128 + F.ascii(F.get("chars", i)))) / (F.size("chars") - 1)
    long_enough = F.lit(False)
    for kind, _, _, least in FORMS:
        long_enough = F.when(F.col("kind") == kind, F.length("value") >= least).otherwise(long_enough)
    placed_spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    judged = placed_spans.withColumn("chars", F.when(F.col("kind") == TOKEN[0], F.split("value", ""))).withColumn(
        "ok", F.when(F.col("kind") == TOKEN[0], score > RATIO).otherwise(long_enough))
    keep = lambda c: F.when(F.col("ok"), F.col(c)).alias(c)
    return judged.select(*ROW, "doc_id", keep("kind"), keep("start"), keep("end"))


def redacted(docs: DataFrame, ratio_table: list[float], mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret; overlapping spans count as one. Sets ``n_chars`` if there is one."""
    docs = placed(docs)
    spans = find_secrets(docs, ratio_table).filter("kind IS NOT NULL")
    before = Window.partitionBy(*ROW).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("new", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
    spans = spans.withColumn("part", F.sum("new").over(Window.partitionBy(*ROW).orderBy("start", "end")))
    merged = spans.groupBy(*ROW, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    cuts = stored(merged.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")), "secrets")
    rows = with_rows(docs, F.struct("*").alias("row")).join(sized(cuts), ROW, "left")
    clean = F.expr(f"""concat(array_join(transform(cuts, (x, i) -> concat(
        substring(row.text, if(i = 0, 0, cuts[i - 1].end) + 1, x.start - if(i = 0, 0, cuts[i - 1].end)), '{mark}')), ''),
        substring(row.text, cuts[size(cuts) - 1].end + 1))""")
    changed = rows.withColumn("clean", F.when(F.col("cuts").isNotNull(), clean).otherwise(F.col("row.text")))
    values = {"text": F.col("clean"), "n_chars": F.when(F.col("cuts").isNull(), F.col("row.n_chars") if "n_chars" in docs.columns else None)
              .otherwise(F.length("clean")).cast("long")}
    return changed.select(*[values[c].alias(c) if c in values else F.col(f"row.`{c}`") for c in docs.columns])


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, their digest, and all spans."""
    docs = table(spark, root, "documents")
    found = find_secrets(docs, train(labelled_samples(docs)))
    known = [kind for kind, *_ in FORMS]
    rank = F.array_position(F.array(*[F.lit(k) for k in [*known, TOKEN[0]]]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span")))
    joined = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda x: x["span"]), ",")
    grouped = found.groupBy(*ROW, "doc_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in known],
        F.collect_list(F.when(F.col("kind").isin(known), span)).alias("base"), F.collect_list(span).alias("every"))
    return grouped.select("doc_id", *[f"n_{k}" for k in known], F.sha2(joined("base"), 256).alias("base_sha256"), joined("every").alias("spans"))
