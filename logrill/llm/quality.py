"""Keep or reject documents by a learned decision list over text statistics.

The statistics are built-in column expressions computed within each row.  From
labelled documents, sequential covering learns rules that recognise bad ones:
a rule gains one threshold at a time until it covers no good document, is cut
back on rows set aside, and counts only if it holds there too; the rows it
covers are then removed and the next rule is learned.  The result is a readable
list of conditions that turns into one ``CASE WHEN``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from logrill.llm.common import BLANKS, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# What the rules may test: shares and means of the counted statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def _repeated_words(grams: str) -> Column:
    """Words covered by three-word windows that occur twice or more.

    ``grams`` holds the hash of the window at each position.  Sorted by hash,
    equal windows are neighbours; each of their positions covers three words,
    less those that the position before it covers.
    """
    ranked = F.sort_array(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))

    def positions(rows: Column) -> Column:
        repeated = F.filter(rows, lambda row, i: (F.get(rows, i - 1)["gram"] == row["gram"])
                            | (F.get(rows, i + 1)["gram"] == row["gram"]))
        return F.sort_array(F.transform(repeated, lambda row: row["at"]))

    def covered(rows: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(positions(rows), start, lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")),
            lambda seen: seen["words"])

    # A one-element array binds the sorted rows, so they are sorted only once.
    return F.when(F.size(grams) > F.size(F.array_distinct(grams)),
                  F.transform(F.array(ranked), covered)[0]).otherwise(F.lit(0).cast("bigint"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts for every row of ``docs``, which stays whole in the struct ``doc``.

    A word is a run of characters other than ASCII white space; a NULL text has
    none.  ``word_chars`` counts code points in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_marks`` exclamation marks, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows found at least twice in the text, the first included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), words_of(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(BLANKS.replace("[", "[^"))).alias("lines"))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    counted = rows.select(
        "doc", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("bigint").alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("grams"))
    return counted.withColumn("n_repeat_words", _repeated_words("grams")).drop("grams")


@dataclass(frozen=True)
class Rule:
    """Reject a document that meets every condition ``(feature, sign, threshold)``."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return "reject if " + " and ".join(f"{name} {sign} {at:.4g}" for name, sign, at in self.conditions)

    def column(self) -> Column:
        tests = [F.coalesce(_feature(name) > at if sign == ">" else _feature(name) <= at, F.lit(False))
                 for name, sign, at in self.conditions]
        return reduce(lambda a, b: a & b, tests)

    def covers(self, rows: np.ndarray) -> np.ndarray:
        covered = np.ones(len(rows), bool)
        for name, sign, at in self.conditions:
            value = rows[:, list(FEATURES).index(name)]
            covered &= value > at if sign == ">" else value <= at
        return covered


def _feature(name: str) -> Column:
    """A feature as a column; 0 where its denominator is 0."""
    part, whole = FEATURES[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _grow(rows: np.ndarray, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the threshold with the highest information gain until no good row is covered."""
    rule, covered = Rule(()), np.ones(len(rows), bool)
    while len(rule.conditions) < max_conditions and (covered & ~bad).any():
        before = np.log2(bad[covered].mean())
        best = (0.0, None)
        for i, name in enumerate(FEATURES):
            values = rows[covered, i]
            cuts = np.unique(np.quantile(values, np.linspace(0, 1, 65)))
            for at in (cuts[1:] + cuts[:-1]) / 2:
                for sign, hit in ((">", values > at), ("<=", values <= at)):
                    if caught := (bad[covered] & hit).sum():
                        best = max(best, (caught * (np.log2(caught / hit.sum()) - before), (name, sign, float(at))),
                                   key=lambda x: x[0])
        if best[1] is None:
            break
        rule = Rule((*rule.conditions, best[1]))
        covered = rule.covers(rows)
    return rule


def _worth(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    """Bad rows covered less good ones, as a share of those covered."""
    covered = rule.covers(rows)
    return (bad[covered].sum() - (~bad)[covered].sum()) / max(1, covered.sum())


def cover(rows: np.ndarray, bad: np.ndarray, min_precision: float = 0.95, max_conditions: int = 4) -> list[Rule]:
    """Learn an ordered list of rules that reject the rows marked ``bad``.

    Every third row is set aside for cutting rules back.  Learning ends with the
    first rule that isn't right for ``min_precision`` of all rows it covers.
    """
    rules: list[Rule] = []
    while bad.any() and not bad.all():
        aside = np.arange(len(rows)) % 3 == 2
        if not bad[~aside].any():
            break
        rule = _grow(rows[~aside], bad[~aside], max_conditions)
        shorter = [Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, rows[aside], bad[aside]))
        covered = rule.covers(rows)
        if bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        rows, bad = rows[~covered], bad[~covered]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, text_col: str = "text",
                id_col: str = "doc_id") -> list[Rule]:
    """Learn from documents with a label: ``labels`` has ``doc_id`` and ``quality``, 0 for bad.

    At most ``sample_rows`` labelled documents, chosen by a hash of their id,
    are used; only their statistics come to the driver.  Rows without a label
    or an id are left out.  Without both good and bad rows no rule is learned.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
                    .select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    # No more than sample_rows pairs of numbers, so they go to the documents.
    labelled = docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"]).select(
        F.col(text_col).alias("text"), F.struct("_id", "_quality").alias("label"))
    found = text_statistics(labelled).select(
        "doc.label._id", "doc.label._quality", *[_feature(name).alias(name) for name in FEATURES]).collect()
    found.sort()
    if not found:
        return []
    return cover(np.array([row[2:] for row in found], float), np.array([row[1] == 0 for row in found]))


def judge(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repetition) and ``kept``."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    verdict = F.when(failed, F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule.column(), F.lit(False))
    return statistics.withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(F.lit(True)))


def keep_good(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    judged = judge(text_statistics(docs, text_col), rules)
    # Exploding a row or nothing, where a filter would be moved down and compute the statistics again.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")).select("doc.*")
