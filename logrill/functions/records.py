"""Column expressions that decode start-up records and render JSON.

Decoding runs inside the JVM.  A start-up message is parsed once with
``from_json`` and the record's schema, in which ``ts`` is a VARIANT: the text
fields come out as text (other JSON values as their JSON text), while ``ts``
keeps its JSON type, so the rules for it (integer, zero-fraction number or
digit string) are checked without a Python UDF.  Repeated field names resolve
to the last occurrence and names match case-sensitively.

Flat field maps parse into a VARIANT (``try_parse_json``); repeated names
there need ``spark.sql.variant.allowDuplicateKeys=true``
(see :func:`logrill.session.ensure_parse_settings`).

The parsers turn a number with a fraction or an exponent into a float, so its
text would come out changed (``1.50`` as ``1.5``).  Such numbers are therefore
passed through the parsers as marked strings (:func:`mark_numbers`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

# The start-up record: eleven text fields, in record order, then ts (epoch ms).
STARTUP_TEXT_FIELDS = [
    "mid", "uid", "appid", "area", "os", "ch", "logType", "vs",
    "logDate", "logHour", "logHourMinute",
]
STARTUP_FIELDS = STARTUP_TEXT_FIELDS + ["ts"]

_CORRUPT = "_corrupt"
# The record as parsed: text fields as text (other JSON values as JSON text),
# ts with its JSON type kept, and the raw text of a message that is not JSON.
STARTUP_PARSE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in STARTUP_TEXT_FIELDS]
    + [StructField("ts", VariantType()), StructField(_CORRUPT, StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_BIGINT_LIMIT = 9.223372036854775808e18


def holds_one_value(text: Column) -> Column:
    """True when ``text``, whose first value is known to parse, is exactly one JSON value.

    Parsers stop after the first value.  Here the text stands in an array before a marker: the array has two
    elements only if nothing else is in the text.  An object whose first closing brace is the last character
    needs no such second parse."""
    flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    return F.coalesce(flat | (F.json_array_length(F.concat(F.lit("["), text, F.lit(',"end"]'))) == 2), F.lit(False))


# A character that valid JSON text can't contain as such, only escaped.
_MARK = "\x03"
_WRITTEN_NUMBER = (r"(?<![\w.+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0|-?[1-9][0-9]{18,})"
                   r"(?![\w.+-])(?!\s*:)")


def mark_numbers(text: Column) -> Column:
    """JSON text with every number that a parser would rewrite (``1.50``, ``1e3``, ``-0``, 19 digits or more)
    as a string of a mark and the number.

    Text is cut at its quotation marks, so every other piece lies outside of
    strings.  Escaped backslashes and quotation marks are put aside before.
    """
    aside = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    pieces = F.transform(F.split(aside, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.regexp_replace(piece, _WRITTEN_NUMBER, '"\\\\u0003$1"')).otherwise(piece))
    marked = F.replace(F.replace(F.array_join(pieces, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.when(text.rlike(r"[:,\[]\s*-?(?:[0-9]+[.eE]|[0-9]{19}|(?<=-)0)") & ~text.rlike("[\x01-\x03]"), marked).otherwise(text)


def as_written(text: Column) -> Column:
    """A value's text after parsing, its marked numbers as they were in the message."""
    inside = F.regexp_replace(text, r'"\\u0003([^"]*)"', "$1")
    return F.when(text.startswith(_MARK), F.substring(text, 2, 1 << 30)).when(text.contains("\\u0003"), inside).otherwise(text)


def message_text(value: Column) -> Column:
    """A topic value (binary or string) as text; NULL stays NULL."""
    return value.cast("string")


def parse_once(text: Column) -> Column:
    """``try_parse_json`` of the text with marked numbers, evaluated once per row.

    Filters on decoded fields would otherwise be pushed below the projection
    that parses, copying the parse into every reference of the filter.  The
    always-true partition-id test marks the projection as non-deterministic,
    which keeps the optimizer from inlining it; the parse then runs once and
    every field is read from the stored variant.
    """
    return F.when(F.spark_partition_id() >= 0, F.try_parse_json(mark_numbers(text)))


def is_json_object(text: Column, variant: Column) -> Column:
    """True when ``text`` is valid UTF-8 holding exactly one JSON object.

    ``variant`` is ``try_parse_json(text)``.  The parser ignores text after the
    first value, so the object must also start with ``{`` and end with ``}``
    apart from JSON blanks.
    """
    check = (
        variant.isNotNull()
        & F.is_valid_utf8(text)
        & (text.startswith("{") | F.ltrim(text, F.lit(" \t\r\n")).startswith("{"))
        & ends_as_object(text)
        & holds_one_value(text)
    )
    return F.coalesce(check, F.lit(False))


def json_text_field(variant: Column, name: str) -> Column:
    """A top-level field as text: strings as written, other values as JSON text."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def epoch_millis(node: Column) -> Column:
    """A JSON value (as a variant) read as bigint epoch milliseconds.

    Accepted: a JSON integer, a JSON number without a fractional part, or a
    string of an optional minus and digits; absent or null gives 0.  Anything
    else, or a value outside bigint, gives NULL (the message is bad).
    """
    text = F.try_variant_get(node, "$", "string")
    # Nearly all are plain digits, which count the same as a number and as a string.  The rules for the
    # others are long; inside a lambda they stay out of the generated loop, which the JVM compiles only if short.
    others = F.transform(F.array(node), lambda value: _epoch_millis_of_others(value))[0]
    return F.when(text.rlike(r"^-?[0-9]{1,18}\z"), text.try_cast("bigint")).otherwise(others)


def _epoch_millis_of_others(node: Column) -> Column:
    text = F.try_variant_get(node, "$", "string")
    return F.when(text.startswith(_MARK), _whole_written(F.substring(text, 2, 1 << 30))).otherwise(_whole_number(node))


def _whole_written(number: Column) -> Column:
    """A JSON number's text as a bigint, by the rules of :func:`_whole_number`: with
    an exponent or over 38 digits it counts as a double, else as a decimal."""
    as_double = number.try_cast("double")
    double = number.rlike("[eE]") | (F.length(F.regexp_replace(number, "[^0-9]", "")) > 38)
    return (F.when(number.rlike(r"^-?[0-9]+(\.0+)?\z"), F.regexp_extract(number, r"^(-?[0-9]+)", 1).try_cast("bigint"))
            .when(double & (as_double == F.floor(as_double)) & (as_double >= -_BIGINT_LIMIT) & (as_double < _BIGINT_LIMIT),
                  as_double.cast("bigint")))


def _whole_number(node: Column) -> Column:
    kind = F.schema_of_variant(node)
    as_text = F.try_variant_get(node, "$", "string")
    as_double = F.try_variant_get(node, "$", "double")
    return (
        F.when(node.isNull() | (kind == "VOID"), F.lit(0).cast("bigint"))
        .when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(node, "$", "bigint"))
        .when(kind.startswith("DECIMAL") & as_text.rlike(r"^-?[0-9]+(\.0+)?\z"),
              F.regexp_extract(as_text, r"^(-?[0-9]+)", 1).try_cast("bigint"))
        .when(kind.isin("DOUBLE", "FLOAT")
              & (as_double == F.floor(as_double))
              & (as_double >= -_BIGINT_LIMIT) & (as_double < _BIGINT_LIMIT),
              as_double.cast("bigint"))
        .when((kind == "STRING") & as_text.rlike(r"^-?[0-9]+\z"), as_text.try_cast("bigint"))
    )


def parse_schema(fields: Sequence[str] = STARTUP_TEXT_FIELDS) -> StructType:
    """The parse schema for some of the text fields, plus ts and ``_corrupt``."""
    return StructType([StructField(name, StringType()) for name in fields]
                      + [StructField("ts", VariantType()), StructField(_CORRUPT, StringType())])


def parse_startup_record(text: Column, fields: Sequence[str] = STARTUP_TEXT_FIELDS) -> Column:
    """The start-up record struct of a message's text, parsed once per row
    (see :func:`parse_once`); a malformed message has ``_corrupt`` set.

    Only ``fields`` (and ``ts``) are extracted; the parser still reads and
    checks the whole object but skips the other values.  Spark cannot prune a
    ``from_json`` schema that has parse options, so callers name the fields
    they need."""
    return F.when(F.spark_partition_id() >= 0, F.from_json(mark_numbers(text), parse_schema(fields), _PARSE_OPTIONS))


def ends_as_object(text: Column) -> Column:
    """The text ends with ``}`` apart from JSON blanks (the parser ignores
    anything after the first value, so trailing text is caught here)."""
    return text.endswith("}") | F.rtrim(text, F.lit(" \t\r\n")).endswith("}")


def startup_record_columns(text: Column, record: Column,
                           fields: Sequence[str] = STARTUP_TEXT_FIELDS) -> dict[str, Column]:
    """The decoded record's columns (``fields`` and ``ts``) plus ``_valid``,
    from a message's text and its parsed record (:func:`parse_startup_record`)."""
    columns = {name: as_written(record[name]) for name in fields}
    columns["ts"] = epoch_millis(record["ts"])
    well_formed = (record.isNotNull() & record[_CORRUPT].isNull()
                   & F.is_valid_utf8(text) & ends_as_object(text) & holds_one_value(text))
    columns["_valid"] = F.coalesce(well_formed, F.lit(False)) & columns["ts"].isNotNull()
    return columns


def json_value_text(text: Column) -> Column:
    """A JSON value's text: a string without quotes, a number, ``true`` or
    ``false`` as written, objects and arrays as compact JSON, null as NULL.
    ``text`` is the value as Spark converts it from a variant, with marked numbers."""
    return as_written(text)


def json_field_map(text: Column, variant: Column) -> Column:
    """A JSON object as ``map<string,string>``: name as written to value as
    text (:func:`json_value_text`).  Not an object gives NULL."""
    # One conversion for the whole object; asking each value for its type takes several times as long.
    fields = F.try_variant_get(variant, "$", "map<string,string>")
    return F.when(is_json_object(text, variant), F.transform_values(fields, lambda k, v: json_value_text(v)))


def record_json(*columns: str) -> Column:
    """One JSON object per row with exactly these fields; NULL fields kept as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
