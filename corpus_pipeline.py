"""Turns the table ``documents`` into token ids for training, in five stages.

Low-quality documents, near duplicates and documents with benchmark items go, secrets are
blanked out, and what is left is encoded. ``run`` writes each stage to the session's shared work
folder and reads it back for the next one, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import byte_bpe, decontamination, line_rules, secret_scan, simhash
from tidewater.llm.common import stored, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what passes the rules for repetition and length, without the lines that a host puts everywhere."""
    return line_rules.kept_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and other random strings."""
    return secret_scan.redacted(docs, secret_scan.train(secret_scan.labelled_samples(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers) and the text decoded from them."""
    coded = byte_bpe.encode_and_decode(docs.select("doc_id", "text"), byte_bpe.rank_file())
    return coded.selectExpr("doc_id", "token_ids", "CAST(decoded AS string) AS text")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark items", decontaminate),
    ("secrets", blank_secrets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the documents under ``sf_dir``.

    Null and empty texts fail the quality rules. Of repeated rows the near-duplicate stage keeps
    one. A null doc_id is kept like any other; an empty table gives an empty result.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
