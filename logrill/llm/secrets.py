"""Find credentials in versioned files, scanning each content only once.

A file's text is addressed by its SHA-256 digest.  A ledger records which
contents were scanned with which version of each rule, and what was found.  A
scan reads only the pairs of content and rule version that the ledger lacks;
findings are then joined to every path and version that holds the content.

A finding is a span ``kind, start, end`` in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.utils import AnalysisException

from logrill.llm.common import stored

FINDINGS = "array<struct<start:int,end:int>>"
LENGTHS = "array<struct<gap:int,size:int,counts:boolean>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose leftmost, non-overlapping matches are findings if the
    text of ``group`` has at least ``min_length`` characters.  Give a changed
    pattern a new ``version``, so that known contents are scanned again."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    version: int = 1


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               min_length=6, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}", min_length=24),
)


def match_lengths(text: Column, rule: SecretRule) -> Column:
    """The matches of a rule in a text: characters before each since the last
    one, its own, and whether it is long enough for a finding."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    matches = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), whole.alias("whole"), part.alias("part"))
    lengths = F.transform(matches, lambda match: F.struct(
        F.length(match["gap"]).alias("gap"), F.coalesce(F.length(match["whole"]), F.lit(0)).alias("size"),
        F.coalesce(F.length(match["part"]) >= rule.min_length, F.lit(False)).alias("counts")))
    return F.when(text.rlike(rule.pattern), lengths).otherwise(F.array().cast(LENGTHS))


def _located(scanned: DataFrame) -> DataFrame:
    """Entries with the findings' positions, which are the lengths before them added up."""
    entry = ["blob", "kind", "version"]
    steps = scanned.select(*entry, F.posexplode("matches").alias("i", "match")).select(*entry, "i", "match.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy(*entry).orderBy("i")).cast("int")
    spans = steps.withColumn("end", end).where("counts").groupBy(*entry).agg(F.sort_array(F.collect_list(
        F.struct((F.col("end") - F.col("size")).alias("start"), "end"))).alias("found"))
    return scanned.select(*entry).join(spans, entry, "left").withColumn(
        "found", F.coalesce("found", F.array().cast(FINDINGS)))


def address(versions: DataFrame, text_col: str = "text") -> DataFrame:
    """``versions`` with ``blob``, the SHA-256 digest of the text; a NULL text counts as empty."""
    return versions.withColumn("blob", F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[SecretRule] = RULES,
             text_col: str = "text") -> DataFrame:
    """The entries ``blob, kind, version, found`` that ``ledger`` lacks for the texts of ``versions``.

    Each distinct text is scanned once, by those rule versions that the ledger
    has no entry for.  An entry without findings is kept too: it says that the
    text is clean.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    contents = address(versions.select(text)).dropDuplicates(["blob"])
    known = F.array().cast("array<string>")
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done"))
        contents = contents.join(done, "blob", "left")
        known = F.coalesce("done", known)
    entries = [F.when(~F.array_contains(known, f"{rule.kind}:{rule.version}"), F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
        match_lengths(F.col("text"), rule).alias("matches"))) for rule in rules]
    return _located(stored(contents.select("blob", F.explode(F.array_compact(F.array(*entries))).alias("entry"))
                                   .select("blob", "entry.*")))


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[SecretRule] = RULES,
         text_col: str = "text") -> DataFrame:
    """``ledger`` with the entries that it lacked for the texts of ``versions``."""
    scanned = scan_new(versions, ledger, rules, text_col)
    return scanned if ledger is None else ledger.unionByName(scanned)


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger kept at ``path``; None before the first scan."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def update_ledger(versions: DataFrame, path: str, rules: Sequence[SecretRule] = RULES, text_col: str = "text") -> DataFrame:
    """Scan what the ledger at ``path`` lacks, add it there, and return the ledger."""
    spark = versions.sparkSession
    scan_new(versions, read_ledger(spark, path), rules, text_col).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule] = RULES,
             text_col: str = "text") -> DataFrame:
    """The rows of ``versions``, each in the struct ``row``, with ``found``: an array of
    ``start, order, end, kind`` by start and then by the order of ``rules``.

    Every path and version that holds a text gets the findings of that text;
    without any, ``found`` is NULL.
    """
    current = F.create_map(*[F.lit(x) for i, rule in enumerate(rules)
                             for x in (f"{rule.kind}:{rule.version}", i)])
    order = F.element_at(current, F.concat_ws(":", "kind", "version"))
    found = (ledger.withColumn("order", order).where("order is not null and size(found) > 0")
                   .select("blob", "kind", "order", F.explode("found").alias("span"))
                   .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                       "span.start", "order", "span.end", "kind"))).alias("found")))
    rows = address(versions.select(F.struct(*versions.columns).alias("row"), F.col(text_col).alias("text")))
    return rows.drop("text").join(found, "blob", "left").select("row", "found")
