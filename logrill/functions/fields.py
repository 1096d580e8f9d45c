"""Field extraction from log lines: blank-, comma- or multi-delimited fields,
and numeric prefixes read the way text tools read them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Separators: runs of blanks (space and tab), a single comma, or a single space or comma.
BLANK_RUNS = "[ \t]+"
COMMA = ","
SPACE_OR_COMMA = "[ ,]"


def fields(line: Column, separator: str = BLANK_RUNS) -> Column:
    """Split a line into fields.  With the default separator (runs of blanks),
    leading and trailing blanks are ignored; any other separator is taken
    literally, so adjacent separators give empty fields."""
    if separator == BLANK_RUNS:
        line = F.regexp_replace(line, "^[ \t]+|[ \t]+\\z", "")
    return F.split(line, separator, -1)


def field(parts: Column, position: int) -> Column:
    """The 1-based field, or an empty string when the line has fewer fields."""
    return F.coalesce(F.get(parts, position - 1), F.lit(""))


def pick_fields(line: Column, positions: list[int], separator: str = BLANK_RUNS,
                joiner: str = " ") -> Column:
    """The chosen fields joined by ``joiner`` (missing fields are empty)."""
    parts = fields(line, separator)
    return F.concat_ws(joiner, *[field(parts, p) for p in positions])


_NUMBER_PREFIX = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"


def leading_number(text: Column) -> Column:
    """The number formed by the longest leading decimal prefix of ``text``
    (sign, digits, fraction, exponent), 0 when there is none."""
    prefix = F.regexp_extract(text, _NUMBER_PREFIX, 0)
    return F.when(prefix == "", F.lit(0.0)).otherwise(prefix.try_cast("double"))


def format_general(x: Column) -> Column:
    """A double as text: an integer when whole, else six significant digits
    with trailing zeros dropped (``%.6g`` style: fixed notation for exponents
    -4..5, scientific with a two-digit exponent outside that range)."""
    digits = F.format_string("%.0f", x)
    general = F.format_string("%.6g", x)
    general = F.regexp_replace(general, r"(\.[0-9]*?)0+(e[+-][0-9]+)?\z", "$1$2")
    general = F.regexp_replace(general, r"\.(e[+-][0-9]+)?\z", "$1")
    return F.when(x == F.rint(x), F.when(x == 0, F.lit("0")).otherwise(digits)).otherwise(general)
