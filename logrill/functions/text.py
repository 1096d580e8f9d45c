"""Column expressions for lines of text: line ends, tokens and key-time lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def strip_carriage_return(line: Column) -> Column:
    """Drop one carriage return at the very end of a line, if present."""
    return F.regexp_replace(line, r"\r\z", "")


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space (U+0020), as an array.

    An empty line has one empty token; a line of spaces has none; otherwise
    trailing spaces are dropped and leading or repeated spaces leave empty
    tokens.  Tabs and other blanks are ordinary characters.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_tokens(line: Column) -> Column:
    """Maximal runs of characters other than the space U+0020 (no empty tokens)."""
    return F.filter(space_tokens(line), lambda t: t != "")


def keyed_line_parts(line: Column) -> dict[str, Column]:
    """Parse ``key millis`` lines; returns key, ts and ``_valid``.

    The line splits at single spaces (tabs and carriage returns are ordinary
    characters).  It is valid when the second piece is an optional sign and
    digits that fit a bigint; the first piece is the key as written, later
    pieces are ignored.
    """
    pieces = F.split(line, " ", -1)
    second = F.get(pieces, 1)
    ts = F.when(second.rlike(r"^[+-]?[0-9]+\z"), second.try_cast("bigint"))
    return {"key": F.get(pieces, 0), "ts": ts, "_valid": F.coalesce(ts.isNotNull(), F.lit(False))}
