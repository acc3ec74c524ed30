"""License notices in documents, by diagonal voting.

All pairs of neighbouring words are joined to their places in the notices searched for. A place
in a text minus one in a notice is a diagonal, and a notice that stands in the text puts its
votes on one; words that were added or left out shift the rest to a neighbouring one. Where near
diagonals have enough votes, the notice is aligned with the text word by word, and found if few
words differ and those that tell it from other licenses are all there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ROW, placed, sized, stored, table, with_rows

#: Short phrases that count only as a whole, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices, with their labels. Numbers and words in capitals must be in the text, and neighbours of them side by side:
#: another word there makes another license.
NOTICES = {
    "licensed under the APACHE license version 2 0": "apache-2.0",
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "licensed under CC BY NC 4 0": "cc-by-nc",
    "licensed under a CREATIVE COMMONS ATTRIBUTION 4 0 international license": "cc-by",
    "licensed under the GNU GENERAL PUBLIC license VERSION 3": "gpl-3.0",
    "licensed under the GNU GENERAL PUBLIC license VERSION 2": "gpl-2.0",
    "this source code form is subject to the terms of the MOZILLA public license v 2 0": "mpl-2.0",
}

#: Words that may be changed, added or left out: one for so many words of a notice, up to a limit.
WORDS_FOR_CHANGE, MOST_CHANGES = 4, 4

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession) -> DataFrame:
    """``first``, ``second``, ``template``, ``place``, ``pairs``, ``changes``, ``phrase``, ``label``: every word pair of all templates."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words, phrase = text.lower().split(), text in PHRASES
        changes = 0 if phrase else min(len(words) // WORDS_FOR_CHANGE, MOST_CHANGES)
        rows += [(a, b, number, i, len(words) - 1, changes, phrase, label) for i, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(
        rows, "first string, second string, template int, place int, pairs int, changes int, phrase boolean, label string")


def coded_notices(spark: SparkSession) -> DataFrame:
    """``template``, its ``notice`` as an array of words, ``coded`` with a letter for each, and the coded parts ``fixed`` that must be in a text."""
    rows = []
    for number, text in enumerate(NOTICES, len(PHRASES)):
        notice = text.lower().split()
        code = lambda part: "".join(chr(65 + notice.index(w)) for w in part.lower().split())
        rows.append((number, notice, code(text), [code(x) for x in re.findall(r"\b[A-Z0-9]+(?: [A-Z0-9]+)*\b", text)]))
    return spark.createDataFrame(rows, "template int, notice array<string>, coded string, fixed array<string>")


def split_words() -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD), "")


def aligned_notices(docs: DataFrame, likely: DataFrame) -> DataFrame:
    """For the rows in ``likely``, the ``notice_labels`` of the notices that stand near the given diagonals, and ``notice_score``.

    The words around a diagonal are coded like the notice's, words not in it as ``@``. Every stretch
    that can hold the notice is compared by edit distance.
    """
    around = F.expr("""transform(places, p -> struct(p.template, p.changes, p.label,
        slice(words, greatest(p.diagonal - p.changes, 0) + 1, p.pairs + 1 + 3 * p.changes) AS around))""")
    near = with_rows(docs, split_words().alias("words")).join(sized(likely), ROW).select(*ROW, F.explode(around).alias("x"))
    near = near.select(*ROW, "x.*").join(F.broadcast(coded_notices(docs.sparkSession)), "template").withColumn(
        "around", F.expr("array_join(transform(around, w -> char(64 + array_position(notice, w))), '')"))
    least = F.expr("""array_min(transform(sequence(0, (2 * changes + 1) * (2 * changes + 1) - 1), k -> transform(
        array(substring(around, 1 + k div (2 * changes + 1), size(notice) - changes + k % (2 * changes + 1))),
        part -> if(forall(fixed, x -> contains(part, x)), levenshtein(part, coded), NULL))[0]))""")
    return near.withColumn("changed", least).filter("changed <= changes").groupBy(*ROW).agg(
        F.collect_set("label").alias("notice_labels"), F.max(1 - F.col("changed") / F.size("notice")).alias("notice_score"))


def find_notices(docs: DataFrame) -> DataFrame:
    """What each document says about its license.

    ``docs`` needs ``doc_id`` and ``text``. Returns the row's position, ``doc_id``, ``n_words``,
    ``n_phrases`` (places of all phrases), ``first_word`` and ``last_word`` (where the first and last
    phrase begin, else null), ``phrase_labels`` and ``labels`` (arrays; all labels in the latter) and
    ``score``: the largest unchanged share of a template. A null text has no words.
    """
    docs = placed(docs)
    texts = with_rows(docs, "doc_id", split_words().alias("words"))
    pairs = texts.select(*ROW, "doc_id", F.size("words").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("first"), F.expr("slice(words, 2, size(words))").alias("second"))).alias("at", "pair"))
    pairs = pairs.select(*ROW, "doc_id", "n_words", "at", "pair.*")
    # One row of each document stays, so that those without a vote are in the result.
    votes = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), ["first", "second"], "left").filter(
        "template IS NOT NULL OR coalesce(at, 0) = 0")
    template = ["template", "pairs", "changes", "phrase", "label"]
    diagonals = votes.groupBy(*ROW, "doc_id", "n_words", *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("template").alias("votes"))
    following = Window.partitionBy(*ROW, "template").orderBy("diagonal").rangeBetween(0, MOST_CHANGES)
    whole = F.col("phrase") & (F.col("votes") == F.col("pairs"))
    # A changed word takes two pairs at most.
    likely = ~F.col("phrase") & (F.col("near_votes") >= F.col("pairs") - 2 * F.col("changes"))
    found = stored(diagonals.withColumn("near_votes", F.sum("votes").over(following)).groupBy(*ROW, "doc_id", "n_words").agg(
        F.count(F.when(whole, 1)).alias("n_phrases"), F.min(F.when(whole, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(whole, F.col("diagonal"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(whole, F.col("label")))).alias("phrase_labels"),
        F.collect_list(F.when(likely, F.struct("template", "diagonal", "pairs", "changes", "label"))).alias("places")), "license-phrases")
    notices = aligned_notices(docs, found.filter(F.size("places") > 0).select(*ROW, "places"))
    labels = F.array_union("phrase_labels", F.coalesce("notice_labels", F.array().cast("array<string>")))
    phrase_score = F.when(F.col("n_phrases") > 0, 1.0).otherwise(0.0)
    return found.join(notices, ROW, "left").select(
        *ROW, "doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", F.sort_array(labels).alias("labels"),
        F.greatest(phrase_score, "notice_score").alias("score"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license phrases and labels."""
    long = lambda c, name=None: F.col(c).cast("long").alias(name or c)
    return find_notices(table(spark, root, "documents")).select(
        "doc_id", long("n_words"), long("n_phrases", "n_base"), long("first_word"), long("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
