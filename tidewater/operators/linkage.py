"""Address linkage: gazetteer, exact key match, spelling correction and fuzzy token match.

Nothing here compares all pairs. Spelling correction joins tokens on their single-
deletion variants; fuzzy matching joins on the words that a query shares with the streets
closest to it, and scores the house numbers of all these streets together. Queries are deduplicated by key first, since
one street address recurs across thousands of cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.session import materialize

GAZETTEER_GROUP = ["residential", "municipio", "zone_id", "zone_name", "street_type", "number_full",
                   "street_name"]

#: Streets and queries with more words than this are compared one by one; of all others every part is listed.
LONG = 8


def build_gazetteer(civic: DataFrame) -> DataFrame:
    """One averaged point per civic address, with zone, municipality and join key.

    Rows with a null grouping field are dropped; each seven-field group averages its
    non-null coordinates; groups without both means are dropped; per address the group
    with the smallest civic id wins. The data is shuffled once, by address: that
    partitioning serves both the per-group average and the per-address choice.
    """
    address = tx.compose_lower("street_type", "street_name", "number_full")
    groups = (civic.dropna(subset=GAZETTEER_GROUP)
              .withColumn("address", address)
              .repartition("address")
              .groupBy("address", *GAZETTEER_GROUP)
              .agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"),
                   F.min("civic_id").alias("first_civic_id"))
              .where(F.col("lon").isNotNull() & F.col("lat").isNotNull()))
    best = groups.groupBy("address").agg(F.min(F.struct("first_civic_id", *GAZETTEER_GROUP, "lon", "lat"))
                                         .alias("g"))
    return best.select("address", tx.address_key("address").alias("key"),
                       "g.street_type", "g.street_name", "g.number_full", "g.zone_id", "g.zone_name",
                       "g.municipio", "g.lon", "g.lat", "g.first_civic_id")


def gazetteer_by_key(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer entry per key: the one with the smallest first civic id."""
    return (gazetteer.groupBy("key")
            .agg(F.min(F.struct("first_civic_id", "address", "zone_id", "zone_name", "municipio", "lat", "lon"))
                 .alias("g"))
            .select("key", F.col("g.address").alias("matched_address"), "g.zone_id", "g.zone_name",
                    "g.municipio", "g.lat", "g.lon", "g.first_civic_id"))


def exact_geocode(cards: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cards with a street phrase, keyed, with the exact-key gazetteer entry or a false flag.

    ``cards`` has card_id and address (street phrase).
    """
    # written once so the filter below cannot be pushed under the phrase extraction and
    # evaluate it a second time
    cards = materialize(cards.select("card_id", "address"))
    keyed = (cards.where(F.col("address").isNotNull() & (F.col("address") != ""))
             .select("card_id", tx.address_key("address").alias("key")))
    entries = gazetteer_by_key(gazetteer)
    out = keyed.join(entries, "key", "left")
    return out.select("card_id", "key", F.col("matched_address").isNotNull().alias("matched"),
                      "matched_address", "zone_id", "zone_name", "lat", "lon")


# ---------------------------------------------------------------- spelling

def known_tokens(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select(F.explode(F.split("key", " ")).alias("token")).where("token != ''").distinct()


def _deletion_variants(tok: str):
    """The token itself and every string made by deleting one of its characters."""
    return F.expr(f"array_distinct(concat(array({tok}), transform(sequence(1, greatest(length({tok}), 1)), "
                  f"i -> concat(substring({tok}, 1, i - 1), substring({tok}, i + 1)))))")


def spelling_corrections(observed_keys: DataFrame, gazetteer: DataFrame, min_len: int = 4) -> DataFrame:
    """For each observed token unknown to the gazetteer (at least ``min_len`` characters), the
    known token at edit distance exactly 1 (smallest by code point), or null; with the
    number of rows whose key contains it.

    ``observed_keys`` has one ``key`` per row, or one per distinct key with its row count in
    ``n_rows``. Candidates come from an equi-join on single-deletion variants, which finds
    every pair at distance 1 (and some at distance 2, which the exact Levenshtein check
    removes); nothing is compared all-pairs.
    """
    known = known_tokens(gazetteer)
    weight = F.col("n_rows") if "n_rows" in observed_keys.columns else F.lit(1)
    row_tokens = observed_keys.select(weight.alias("n_rows"),
                                      F.explode(F.array_distinct(F.split("key", " "))).alias("token")) \
        .where("token != ''")
    counts = row_tokens.groupBy("token").agg(F.sum("n_rows").cast("long").alias("n_cards"))
    unknown = (counts.where(F.length("token") >= min_len)
               .join(known, "token", "left_anti"))
    u_var = unknown.select("token", F.explode(_deletion_variants("token")).alias("v"))
    k_var = known.select(F.col("token").alias("known"), F.explode(_deletion_variants("token")).alias("v"))
    pairs = (u_var.join(k_var, "v").select("token", "known").distinct()
             .where(F.levenshtein("token", "known") == 1))
    best = pairs.groupBy("token").agg(F.min("known").alias("correction"))
    return unknown.join(best, "token", "left").select("token", "correction", "n_cards")


def apply_corrections(keyed: DataFrame, corrections: DataFrame, id_col: str = "card_id") -> DataFrame:
    """Rewrite corrected tokens of each key and re-sort it; drop rows holding an uncorrectable token.

    ``keyed`` has ``id_col`` and ``key``; other columns are kept. Tokens not listed in
    ``corrections`` are kept as they are.
    """
    fixes = corrections.select("token", "correction", F.lit(True).alias("_listed"))
    toks = keyed.select(id_col, F.explode(F.split("key", " ")).alias("token"))
    rebuilt = (toks.join(fixes, "token", "left")
               .groupBy(id_col)
               .agg(F.array_join(F.sort_array(F.collect_list(F.coalesce("correction", "token"))), " ").alias("key"),
                    F.max(F.col("_listed") & F.col("correction").isNull()).alias("_bad")))
    return (keyed.drop("key").join(rebuilt, id_col)
            .where(F.col("_bad").isNull() | ~F.col("_bad")).drop("_bad"))


# ---------------------------------------------------------------- fuzzy match

def _distinct_tokens(key: str) -> Column:
    return F.array_distinct(F.filter(F.split(F.col(key), " "), lambda t: t != F.lit("")))


def _with_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with the distinct words of their key, sorted, and its distinct digit runs."""
    tokens = _distinct_tokens("key")
    return (rows.withColumn("words", F.sort_array(F.filter(tokens, lambda t: ~t.rlike("^[0-9]+$"))))
            .withColumn("digits", F.sort_array(F.filter(tokens, lambda t: t.rlike("^[0-9]+$")))))


def _parts(words: str, least: Column | int) -> Column:
    """Every part of the sorted ``words`` that has at least ``least`` of them."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(words, none, lambda parts, word: F.concat(parts, F.transform(parts, lambda part: F.concat(part, F.array(word)))))
    return F.filter(every, lambda part: F.size(part) >= least)


def _long_matches(wanted: DataFrame, streets: DataFrame) -> DataFrame:
    """``words``, ``street`` and the words ``shared`` by both, where one of them is too long to list all its parts.

    Of a query's words only the rarest are looked up, so many that a street with none of them
    has too few words in common.
    """
    spread = streets.select("street", F.explode("street").alias("token"))
    frequency = spread.groupBy("token").agg(F.count(F.lit(1)).alias("n_streets"))
    tokens = wanted.select("words", "needed", F.explode("words").alias("token"))
    rarest = F.row_number().over(Window.partitionBy("words").orderBy("n_streets", "token"))
    probed = (tokens.join(frequency, "token", "left").fillna(0, ["n_streets"]).withColumn("place", rarest)
              .where(F.col("place") <= F.size("words") - F.greatest("needed", F.lit(1)) + 1).select("words", "token"))
    found = probed.join(spread.where(F.size("street") > LONG), "token").unionByName(
        probed.where(F.size("words") > LONG).join(spread.where(F.size("street") <= LONG), "token"))
    return found.select("words", "street").distinct().withColumn("shared", F.array_intersect("words", "street"))


def _shared_words(wanted: DataFrame, streets: DataFrame, num: int, den: int) -> tuple[DataFrame, DataFrame]:
    """What the combinations of words have in common with the streets closest to them, and the streets that hold it.

    ``wanted`` has each combination of words once, with the most digit runs of its queries. The first result has
    ``words``, ``shared`` and the ``most`` words that any street shares with them; the second ``shared`` and ``street``.
    """
    # common words needed at least, if all digit runs agree: 2 * common + runs > share * (2 * words + runs)
    needed = F.greatest(F.lit(0), F.floor((2 * F.size("words") * num - F.col("most_runs") * (den - num)) / (2 * den)) + 1)
    wanted = wanted.withColumn("needed", needed)
    long = materialize(_long_matches(wanted, streets))
    none = F.array().cast("array<string>").alias("shared")
    holders = materialize(streets.where(F.size("street") <= LONG).select(F.explode(_parts("street", 0)).alias("shared"), "street").unionByName(
        streets.where(F.size("street") > LONG).select(none, "street")).unionByName(
        long.where((F.size("street") > LONG) & (F.size("shared") > 0)).select("shared", "street").distinct()))
    asked = wanted.where(F.size("words") <= LONG).select("words", F.explode(_parts("words", F.col("needed"))).alias("shared")).unionByName(
        wanted.where((F.size("words") > LONG) & (F.col("needed") == 0)).select("words", none))
    found = asked.join(holders.select("shared").distinct(), "shared").select("words", "shared").unionByName(
        long.select("words", "shared")).distinct().join(wanted, "words")
    found = found.withColumn("most", F.max(F.size("shared")).over(Window.partitionBy("words")))
    found = materialize(found.where(2 * F.size("shared") + F.col("most_runs") >= 2 * F.col("most")).select("words", "shared", "most"))
    return found, holders.join(found.select("shared").distinct(), "shared", "left_semi")


def token_overlap_match(queries: DataFrame, gazetteer: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Best gazetteer entry for each query by weighted token containment.

    ``queries`` has ``qid``, ``key`` and ``address`` (used for the house number).
    score = weight(query ∩ candidate) / weight(query), words weigh 1 and digit runs 0.5;
    a match needs a best score strictly above ``threshold``. Ties go to the nearest house
    number (a candidate without one is infinitely far), then the smallest first civic id;
    a query without a number takes the candidates holding the lower median number of the
    tied ones, then the smallest first civic id.

    Queries and entries meet by the words they share, never one by one: all streets with the
    same shared words have one index of their house numbers, where equal numbers count as one.
    So "via dei" something meets each number of all these streets once, however many there are.
    An entry also stands under fewer words than it shares with a query, but then its score is
    below the one it has under all of them. Scores compare as integers, so a score of exactly
    the threshold is rejected.

    Returns qid, matched_address, score, zone_id, zone_name, municipio, lat, lon.
    """
    num, den = int(round(threshold * 1000)), 1000
    number = F.coalesce(F.regexp_extract("address", "([0-9]+)", 1).try_cast("double"), F.lit(float("inf")))
    entries = materialize(_with_parts(gazetteer).groupBy(F.col("words").alias("street"), F.col("digits").alias("runs"), number.alias("cnum"))
                          .agg(F.count(F.lit(1)).alias("n"), F.min("first_civic_id").alias("gid")))
    asked = materialize(_with_parts(queries).select(
        "qid", "words", "digits", F.regexp_extract("address", r"(?U)\b([0-9]+)\b", 1).try_cast("double").alias("qnum"),
        (2 * F.size("words") + F.size("digits")).alias("tot2")))

    wanted = materialize(asked.groupBy("words").agg(F.max(F.size("digits")).alias("most_runs")))
    close, holders = _shared_words(wanted, entries.select("street").distinct(), num, den)
    index = materialize(holders.join(entries, "street").groupBy("shared", "runs", "cnum").agg(F.sum("n").alias("n"), F.min("gid").alias("gid")))

    looked_up = asked.join(close, "words").drop("words")
    closest = (F.size("shared") == F.col("most")) & (F.col("most") > 0)
    # with fewer words than the closest streets share, or none, an entry needs digit runs in common
    runs = looked_up.where(~closest & (2 * F.size("shared") + F.size("digits") >= 2 * F.col("most"))).withColumn("run", F.explode("digits"))
    by_runs = runs.join(index.withColumn("run", F.explode("runs")), ["shared", "run"]).where(F.array_intersect("digits", "runs")[0] == F.col("run"))
    scored = looked_up.where(closest).join(index, "shared").unionByName(by_runs.drop("run"))
    scored = (scored.withColumn("ov2", 2 * F.size("shared") + F.size(F.array_intersect("digits", "runs")))
              .where(F.col("ov2") * den > F.col("tot2") * num).select("qid", "qnum", "tot2", "ov2", "cnum", "n", "gid"))
    best = F.min(F.struct((-F.col("ov2")).alias("less"), F.abs(F.col("cnum") - F.col("qnum")).alias("gap"), "gid")).alias("pick")
    numbered = scored.where(F.col("qnum").isNotNull()).groupBy("qid", "tot2").agg(best)

    per_q = Window.partitionBy("qid")
    tied = scored.where(F.col("qnum").isNull()).withColumn("best", F.max("ov2").over(per_q)).where(F.col("ov2") == F.col("best"))
    tied = tied.withColumn("upto", F.sum("n").over(per_q.orderBy("cnum"))).withColumn("middle", F.floor((F.sum("n").over(per_q) - 1) / 2) + 1)
    tied = tied.withColumn("med", F.min(F.when(F.col("upto") >= F.col("middle"), F.col("cnum"))).over(per_q)).where(F.col("cnum") == F.col("med"))
    chosen = numbered.unionByName(tied.withColumn("qnum", F.col("cnum")).groupBy("qid", "tot2").agg(best))
    return chosen.select("qid", (-F.col("pick.less") / F.col("tot2")).alias("score"), F.col("pick.gid").alias("first_civic_id")).join(
        gazetteer, "first_civic_id").select("qid", F.col("address").alias("matched_address"), "score", "zone_id", "zone_name", "municipio", "lat", "lon")


def query_number(address: str = "address") -> Column:
    """House number of a query address: its first whole-word digit run ('' if none)."""
    return F.regexp_extract(F.col(address), r"(?U)\b([0-9]+)\b", 1)


def _query_id() -> Column:
    """What tells apart the queries of a job: their key and house number."""
    return F.concat_ws("#", "key", "_qn")


def fuzzy_match_cards(cards: DataFrame, gazetteer: DataFrame, threshold: float = 0.6) -> DataFrame:
    """token_overlap_match for cards (card_id, key, address), run once per distinct (key, number)."""
    with_q = cards.withColumn("_qn", query_number())
    distinct_q = (with_q.groupBy("key", "_qn").agg(F.min("address").alias("address"))
                  .withColumn("qid", _query_id()))
    distinct_q = materialize(distinct_q)
    matched = token_overlap_match(distinct_q, gazetteer, threshold)
    resolved = distinct_q.join(matched, "qid").drop("qid", "address")
    return with_q.join(resolved, ["key", "_qn"]).drop("_qn")


def geocode_cards(cards: DataFrame, gazetteer: DataFrame, spelling: bool = True,
                  threshold: float = 0.6, min_len: int = 4, id_col: str = "card_id"
                  ) -> tuple[DataFrame, DataFrame]:
    """The whole resolution cascade for rows (``id_col``, address).

    Spelling correction (optional) → exact key match → weighted token match. The work runs
    on distinct (key, house number) pairs, which are far fewer than rows, and is joined back
    to the rows at the end. Returns (resolved, audit): resolved has ``id_col``, address,
    matched_address, method, score, zone_id, zone_name, municipio, lat, lon; audit has one
    row per input row with the original address, the choice, its score and drop reason.
    """
    # the addresses are written once first, so the filter cannot be pushed under an upstream
    # phrase extraction and evaluate it a second time
    cards = materialize(cards.select(id_col, "address"))
    rows = materialize(cards.where(F.col("address").isNotNull() & (F.col("address") != ""))
                       .select(id_col, "address", tx.address_key("address").alias("key"),
                               query_number().alias("_qn")))
    queries = rows.groupBy("key", "_qn").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.min("address").alias("address"))
    if spelling:
        corrections = spelling_corrections(queries.select("key", "n_rows"), gazetteer, min_len)
        fixed = apply_corrections(queries.withColumn("qid", _query_id())
                                  .withColumn("orig_key", F.col("key")), corrections, "qid")
        fixed = fixed.withColumnRenamed("key", "fixed_key").withColumnRenamed("orig_key", "key")
    else:
        fixed = queries.withColumn("qid", _query_id()).withColumn("fixed_key", F.col("key"))
    fixed = materialize(fixed.select("qid", "key", "_qn", "fixed_key", "address"))
    entries = gazetteer_by_key(gazetteer).withColumnRenamed("key", "fixed_key")
    exact = fixed.join(entries, "fixed_key").select(
        "qid", "matched_address", F.lit("exact").alias("method"), F.lit(1.0).alias("score"),
        "zone_id", "zone_name", "municipio", "lat", "lon")
    rest = fixed.join(entries.select("fixed_key"), "fixed_key", "left_anti") \
        .select("qid", F.col("fixed_key").alias("key"), "address")
    fuzzy = token_overlap_match(rest, gazetteer, threshold).select(
        "qid", "matched_address", F.lit("fuzzy").alias("method"), "score",
        "zone_id", "zone_name", "municipio", "lat", "lon")
    per_query = materialize(fixed.select("qid", "key", "_qn").join(exact.unionByName(fuzzy), "qid", "left"))
    audit = (rows.join(fixed.select("key", "_qn", F.lit(True).alias("_kept")), ["key", "_qn"], "left")
             .join(per_query.drop("qid"), ["key", "_qn"], "left")
             .select(id_col, F.col("address").alias("original"), F.col("matched_address").alias("choice"),
                     "method", "score",
                     F.when(F.col("_kept").isNull(), F.lit("uncorrectable_token"))
                     .when(F.col("matched_address").isNull(), F.lit("no_match")).alias("drop_reason")))
    resolved = (rows.join(per_query.where(F.col("matched_address").isNotNull()).drop("qid"), ["key", "_qn"])
                .select(id_col, "address", "matched_address", "method", "score", "zone_id", "zone_name",
                        "municipio", "lat", "lon"))
    return resolved, audit
