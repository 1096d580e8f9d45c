"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are counted by encoded length.  Sums from the longest length down
then answer, for each length taken as a limit, how many documents exceed it
and how many tokens remain if documents are cut there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from logrill.llm.common import stored
from logrill.llm.words import encoder
from logrill.session import ship_to_executors

BLOCK = 1024


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every row; NULL and empty texts have none."""
    spark = docs.sparkSession
    ship_to_executors(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer.value).count
        for batch in batches:
            counts = [count(text or b"") for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64())})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_tokens bigint")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with what it means as a context limit.

    ``n_docs`` have exactly this length and ``n_longer`` exceed it;
    ``share_within`` is the part of documents no longer, so the q-quantile is
    the smallest ``n_tokens`` with ``share_within >= q``.  ``total_tokens`` is
    the corpus as it is, ``kept_tokens`` what remains of it if documents are
    cut at this length.  No documents give no rows.

    Sums run within blocks of lengths and then over the blocks, so that no task
    orders all lengths.
    """
    by_length = stored(counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
                             .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_docs") * F.col("n_tokens")
    blocks = by_length.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    everything = Window.partitionBy()
    blocks = blocks.select("block", F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
                           F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("tokens_after"),
                           F.sum("docs").over(everything).alias("total_docs"),
                           F.sum("tokens").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = by_length.join(blocks, "block").select(
        "n_tokens", "n_docs", "total_docs", "total_tokens",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_after")).alias("n_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_after")).alias("tokens_longer"))
    return rows.select(
        "n_tokens", "n_docs", "n_longer", (1 - F.col("n_longer") / F.col("total_docs")).alias("share_within"),
        "total_tokens", (F.col("total_tokens") - F.col("tokens_longer")
                         + F.col("n_longer") * F.col("n_tokens")).alias("kept_tokens"))
