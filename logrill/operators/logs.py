"""Log-line operators: search, invert, rewrite, delete and field extraction.

Each takes a frame of lines (with whatever identifying columns it carries,
such as path and line number) and returns a frame of the same grain.  Literal
substring tests use ``contains``; patterns use Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logrill.functions.fields import (
    BLANK_RUNS, field, fields, format_general, leading_number, pick_fields)
from logrill.operators.scan import running_max


def search(lines: DataFrame, pattern: str, value: str = "value", regex: bool = False,
           invert: bool = False) -> DataFrame:
    """Lines that contain ``pattern`` (or, with ``invert``, that do not)."""
    hit = F.col(value).rlike(pattern) if regex else F.col(value).contains(pattern)
    return lines.where(~hit if invert else hit)


def rewrite(lines: DataFrame, pattern: str, replacement: str, value: str = "value") -> DataFrame:
    """Replace every match of ``pattern``, left to right, in each line."""
    return lines.withColumn(value, F.regexp_replace(F.col(value), pattern, replacement))


def delete_lines(lines: DataFrame, pattern: str, value: str = "value") -> DataFrame:
    """Drop lines matching the regular expression ``pattern``."""
    return lines.where(~F.col(value).rlike(pattern))


def extract_fields(lines: DataFrame, positions: list[int], separator: str = BLANK_RUNS,
                   keep: tuple[str, ...] = ("path", "line_no"), value: str = "value",
                   out: str = "out") -> DataFrame:
    """The chosen 1-based fields of every line, joined by one space."""
    return lines.select(*keep, pick_fields(F.col(value), positions, separator).alias(out))


def derive_fields(lines: DataFrame, increment: float = 1, keep: tuple[str, ...] = ("path", "line_no"),
                  value: str = "value") -> DataFrame:
    """Field 1, field 1 read as a number plus ``increment``, and field 1 in quotes."""
    first = field(fields(F.col(value)), 1)
    return lines.select(*keep, first.alias("f1"),
                        format_general(leading_number(first) + F.lit(float(increment))).alias("plus_one"),
                        F.concat(F.lit('"'), first, F.lit('"')).alias("quoted"))


def add_lines(lines: DataFrame, pattern: str, text: str, where: str = "after", value: str = "value",
              order: str = "sub") -> DataFrame:
    """Add a line of ``text`` after (or before) every line matching the regular
    expression ``pattern``.  Added lines keep their neighbour's columns and get
    ``sub`` 1 (after) or -1 (before); original lines get 0, so ordering by the
    line position and then ``sub`` gives the edited file."""
    step = 1 if where == "after" else -1
    hit = F.coalesce(F.col(value).rlike(pattern), F.lit(False))
    extra = F.when(hit, F.array(F.struct(F.lit(step).alias("s"), F.lit(text).alias("v"))))
    entries = F.concat(F.array(F.struct(F.lit(0).alias("s"), F.col(value).alias("v"))),
                       F.coalesce(extra, F.array().cast("array<struct<s:int,v:string>>")))
    others = [c for c in lines.columns if c != value]
    return (lines.select(*others, F.explode(entries).alias("_e"))
                 .select(*others, F.col("_e.s").alias(order), F.col("_e.v").alias(value)))


def change_lines(lines: DataFrame, pattern: str, text: str, value: str = "value") -> DataFrame:
    """Replace every line matching ``pattern`` by ``text``."""
    return lines.withColumn(value, F.when(F.col(value).rlike(pattern), F.lit(text)).otherwise(F.col(value)))


ENTRY_START = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} "


def entry_traces(lines: DataFrame, level: str) -> DataFrame:
    """Log entries of one level with the lines that follow them, such as a stack trace.

    An entry starts at a line with a date-time and runs up to the next such line
    of its file.  Returns ``path, line_no, value`` of its first line, ``n_lines``
    and the other lines in ``trace``, one newline between them.  A long file is
    scanned in blocks, so an entry may begin in one and go on in another.
    """
    starts = F.col("value").rlike(ENTRY_START)
    wanted = F.regexp_extract("value", ENTRY_START + "([^ ]*)", 1) == level
    marked = lines.select("path", "line_no", "value",
                          F.when(starts, F.struct("line_no", wanted.alias("wanted"))).alias("start"))
    inside = running_max(marked, ["path"], ["path", "line_no"], "start", "entry").where("entry.wanted")
    entries = inside.groupBy("path", F.col("entry.line_no").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("at"), "value"))).alias("lines"))
    rest = F.transform(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), lambda line: line["value"])
    return entries.select("path", "line_no", F.col("lines")[0]["value"].alias("value"),
                          F.size("lines").cast("bigint").alias("n_lines"), F.array_join(rest, "\n").alias("trace"))
