"""Mix sources to target weights by repeating and thinning their documents.

Every source gets a target share of all words by its weight, but at most a
fixed number of times what it has; what is cut off goes to the others by
weight.  A source's rate is its target over its size.  Each document is taken
``floor(rate)`` times, plus once more with a probability equal to the rate's
fraction.  That draw is a hash of the document's id and a seed, so reruns
agree.  Several seeds are tried for each source, and the one whose words come
closest to the target is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from logrill.llm.common import stored, words_of

SEEDS = 64


def source_targets(totals: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, NULL last, take the weights in turn.  The
    table has one row per source, which is what the single ordered window
    below sees.  Sources that reach their limit at the lowest share come
    first; the share of the first source that stays below its limit is the
    final one for all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    rows = totals.select("source", "source_size", weight.alias("weight"), limit.alias("most"))
    full_at = F.col("most") / F.col("weight")
    order = Window.orderBy(full_at, F.col("source").isNull(), F.col("source"))
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onward))
    rows = rows.withColumn("full_at", full_at).withColumn("share", share)
    final = F.min(F.when(F.col("full_at") >= F.col("share"), F.struct("full_at", "share"))).over(everything)
    return rows.select("source", "source_size",
                       F.least("most", F.col("weight") * F.coalesce(final["share"], F.lit(0.0))).alias("target"))


def _copies(rate: Column, seed: Column | int, doc_id: Column) -> Column:
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")).cast("bigint")


def mixing_rates(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``source, source_size, target, rate, seed``: how the mix treats each source.

    Sizes count words.  A source without words has target and rate 0.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               F.size(words_of(F.col(text_col))).cast("bigint").alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = stored(source_targets(totals, weights, max_repeats).withColumn("rate", rate))
    drawn = _with_source(sizes, rates, "source").groupBy("source").agg(
        F.first("of_source").alias("of_source"),
        *[F.sum(F.col("size") * _copies(F.col("of_source.rate"), i, F.col("doc_id"))).alias(f"taken_{i}")
          for i in range(SEEDS)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("of_source.target")).alias("off"),
                                          F.lit(i).alias("seed")) for i in range(SEEDS)]))
    return stored(drawn.select("source", "of_source.source_size", "of_source.target", "of_source.rate",
                               best["seed"].alias("seed")))


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row.

    ``size`` counts words (0 for NULL and empty texts); ``copies`` is how often
    the mix takes the document.  Rows that repeat a doc_id share its draw.
    """
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.size(words_of(F.col(text_col))).cast("bigint").alias("size"))
    return _with_source(sizes, rates, "source").select(
        "doc_id", "source", "size", "of_source.source_size", "of_source.target",
        _copies(F.col("of_source.rate"), F.col("of_source.seed"), F.col("doc_id")).alias("copies"))


def take(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, unchanged."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"))
    copies = _copies(F.col("of_source.rate"), F.col("of_source.seed"), F.col("doc_id"))
    return (_with_source(rows, rates, "source")
            .select(F.explode(F.array_repeat("doc", copies.cast("int"))).alias("doc")).select("doc.*"))


def _with_source(rows: DataFrame, rates: DataFrame, source: str) -> DataFrame:
    """Add the struct ``of_source``, what ``rates`` says of the row's source; NULL matches NULL."""
    named = rates.select(F.col("source").alias("_source"), F.struct("*").alias("of_source"))
    return rows.join(named, rows[source].eqNullSafe(named["_source"])).drop("_source")
