"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logrill.llm import (bytepairs, exact, lengths, lines, mixing, negatives, packing, pages, quality, repeats,
                         secrets, simhash, vectors, whitening)
from logrill.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def _tokenizer_file(folder: str | None, name: str = TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, folder: str, ledger_path: str | None = None) -> DataFrame:
    """Credentials in every document: their number by kind and their spans.

    ``spans`` lists ``kind:start:end`` by start, comma-joined; ``base_sha256``
    is the digest of that list.  With a ``ledger_path``, texts that an earlier run
    has scanned are not scanned again.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs, ledger_path) if ledger_path else secrets.scan(docs)
    found = secrets.findings(docs, ledger)
    spans = F.coalesce(F.array_join(F.transform("found", lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ","), F.lit(""))
    counts = [_found_of(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.RULES]
    return found.select("row.doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def _found_of(kind: str) -> Column:
    found = F.coalesce("found", F.array())
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("bigint")


def token_length_histogram(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many documents and tokens remain at every context limit."""
    docs = read_table(spark, folder, "documents")
    return lengths.length_histogram(lengths.token_counts(docs, _tokenizer_file(tokenizer_dir)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it belongs to."""
    groups = simhash.near_duplicate_groups(simhash.fingerprints(read_table(spark, folder, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    digests = exact.stored(exact.text_digests(read_table(spark, folder, "documents")))
    return exact.resolve(digests, exact.build_index(digests))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, by rules learned from the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.learn_rules(docs, read_table(spark, folder, "labels"))
    return quality.judge(quality.text_statistics(docs), rules).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(packing.token_pieces(docs, _tokenizer_file(tokenizer_dir)))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix(docs, mixing.mixing_rates(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur again."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def known_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds already."""
    return lines.remove_known_lines(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    extracted = pages.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page.page_id", "page.url", F.col("main_text").alias("text"),
                            F.length("main_text").cast("bigint").alias("n_chars"))


def byte_pair_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    decoded = bytepairs.round_trip(read_table(spark, folder, "documents"),
                                   _tokenizer_file(tokenizer_dir, BYTE_PAIR_RANKS))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.  Every seventh vector has the next label, as noise."""
    rows = read_table(spark, folder, "embeddings")
    label = F.col("label").cast("bigint")
    label = F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    whole = vectors.whole_vectors(rows, scale=256).select("vec_id", label.alias("label"), "x")
    return negatives.mine(whole, F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    rows = read_table(spark, folder, "embeddings")
    return whitening.whiten(vectors.whole_vectors(rows, scale=64, shift=1_000_000), components=16)
