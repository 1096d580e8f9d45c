"""Prepare a corpus for training: filter, remove copies, mix and pack.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables; its result is stored and becomes the next
stage's input.  All stages but the last return documents with their columns
unchanged.

    run(spark, "/data/tables")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logrill.llm import exact, mixing, packing, quality, simhash
from logrill.llm.common import stored
from logrill.session import materialize
from logrill.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and bad documents, by rules learned from the labels."""
    return quality.keep_good(docs, quality.learn_rules(docs, read_table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id, once."""
    digests = stored(exact.text_digests(docs))
    keep = (exact.resolve(digests, exact.build_index(digests)).where("kept")
                 .select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest")).distinct())
    return _matching(docs.withColumn("_digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))), keep,
                     ("_digest",)).dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id, once.

    Ids can be missing or stand for several texts, so a document is known by
    its id and its text.  One without an id stays only where none has any.
    """
    docs = docs.withColumn("_text", F.xxhash64("text"))
    groups = simhash.near_duplicate_groups(simhash.fingerprints(docs, more=["_text"]))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_text"))
    keep = groups.groupBy("root").agg(first.alias("first")).select(F.col("first.doc_id").alias("_id"), "first._text")
    return _matching(docs, keep, ("_text",)).dropDuplicates(["doc_id", "_text"]).drop("_text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their target weights."""
    return mixing.take(docs, mixing.mixing_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


def _matching(docs: DataFrame, keep: DataFrame, more: tuple[str, ...]) -> DataFrame:
    """The rows of ``docs`` whose id and further columns ``keep`` has; a missing id matches a missing id."""
    same = docs["doc_id"].eqNullSafe(keep["_id"])
    for name in more:
        same &= docs[name] == keep[name]
    return docs.join(keep, same, "left_semi")


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` to packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
