"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logrill.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``, both bigint).

    ``root`` is the smallest node reachable.  Alternates two steps until
    nothing changes: every neighbour larger than a node, then every neighbour
    smaller than it, is linked to the smallest node around it.  Both are a
    grouped minimum and a join, so a node with very many neighbours is
    combined before the shuffle and split by the join.  The number of rounds
    grows with the logarithm of the longest chain.  Each round's edges are
    stored, which keeps the plan short and lets the job outlive an executor.
    """
    links = stored(_downward(edges))
    before = _digest(links)
    while before[0]:
        links = stored(_to_smallest(_to_smallest(links, up=True), up=False))
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return (edges.where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame, up: bool) -> DataFrame:
    if up:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = around.join(smallest, "a")
    if up:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return _downward(moved)


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
