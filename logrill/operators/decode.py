"""Decoding operators: topic messages into start-up records, lines into keyed events.

Every decoder marks rows with ``_valid`` and offers three ways to treat bad
input: ``"fail"`` stops the job at the first bad row, ``"drop"`` keeps only
valid rows, and :func:`split_valid` returns the valid rows and a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logrill.functions.records import (
    STARTUP_FIELDS, STARTUP_TEXT_FIELDS, ends_as_object, holds_one_value, is_json_object, json_field_map, message_text,
    parse_once, parse_startup_record, startup_record_columns)
from logrill.functions.text import keyed_line_parts
from logrill.session import ensure_parse_settings
from logrill.sources.tables import spread

VALID = "_valid"


def _on_bad(df: DataFrame, on_bad: str, message: str) -> DataFrame:
    if on_bad == "fail":
        # A filter is always evaluated, so the first bad row stops the job.
        checked = F.when(~F.col(VALID), F.raise_error(F.lit(message))).otherwise(F.lit(True))
        return df.where(checked).drop(VALID)
    if on_bad == "drop":
        return df.where(F.col(VALID)).drop(VALID)
    if on_bad == "mark":
        return df
    raise ValueError(f"on_bad must be 'fail', 'drop' or 'mark', not {on_bad!r}")


def decode_startup(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
                   on_bad: str = "drop", fields: tuple[str, ...] = tuple(STARTUP_TEXT_FIELDS)) -> DataFrame:
    """Decode topic messages into the twelve-field start-up record.

    ``keep`` lists message columns to carry along (partition, offset, ...);
    ``fields`` the text fields to extract (``ts`` always is).
    The JSON is parsed once per message with the record's schema (``ts`` kept
    as a variant so its JSON type can be checked).
    """
    ensure_parse_settings(messages.sparkSession)
    parsed = spread(messages.select(*keep, value)) \
        .select(*keep, message_text(F.col(value)).alias("_text")) \
        .withColumn("_rec", parse_startup_record(F.col("_text"), fields))
    columns = startup_record_columns(F.col("_text"), F.col("_rec"), fields)
    wanted = [name for name in STARTUP_FIELDS if name in columns]
    decoded = parsed.select(*keep, *[columns[name].alias(name) for name in wanted],
                            columns[VALID].alias(VALID))
    return _on_bad(decoded, on_bad, "undecodable start-up message")


def startup_rejects(messages: DataFrame, value: str = "value",
                    keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The messages the start-up decoder calls bad, with their raw text."""
    ensure_parse_settings(messages.sparkSession)
    parsed = messages.select(*keep, message_text(F.col(value)).alias("raw")) \
                     .withColumn("_rec", parse_startup_record(F.col("raw"), ()))
    columns = startup_record_columns(F.col("raw"), F.col("_rec"), ())
    return parsed.where(~columns[VALID]).select(*keep, "raw")


def classify_startup_rejects(messages: DataFrame, value: str = "value",
                             keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The bad messages with the first rule each one breaks, and their raw text."""
    ensure_parse_settings(messages.sparkSession)
    parsed = messages.select(*keep, message_text(F.col(value)).alias("raw")) \
                     .withColumn("_rec", parse_startup_record(F.col("raw"), ()))
    columns = startup_record_columns(F.col("raw"), F.col("_rec"), ())
    reason = (F.when(F.col("raw").isNull(), "null value")
              .when(~F.is_valid_utf8("raw"), "not utf-8")
              .when(F.col("_rec").isNull() | F.col("_rec._corrupt").isNotNull()
                    | ~ends_as_object(F.col("raw")) | ~holds_one_value(F.col("raw")), "not one json object")
              .otherwise("bad ts"))
    return parsed.where(~columns[VALID]).select(*keep, reason.alias("reason"), "raw")


def split_valid(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a frame decoded with ``on_bad="mark"``."""
    return (marked.where(F.col(VALID)).drop(VALID), marked.where(~F.col(VALID)).drop(VALID))


def message_field_maps(messages: DataFrame, value: str = "value",
                       keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each message that holds one JSON object as a flat ``fields`` map."""
    ensure_parse_settings(messages.sparkSession)
    parsed = messages.select(*keep, message_text(F.col(value)).alias("_text")) \
                     .withColumn("_json", parse_once(F.col("_text")))
    # A filter on the finished map would make Spark build every map twice.
    objects = parsed.where(is_json_object(F.col("_text"), F.col("_json")))
    return objects.select(*keep, json_field_map(F.col("_text"), F.col("_json")).alias("fields"))


def decode_keyed_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",),
                       on_bad: str = "drop") -> DataFrame:
    """``key millis`` lines into ``key, ts, n = 1``."""
    parts = keyed_line_parts(F.col(value))
    decoded = lines.select(*keep, parts["key"].alias("key"), parts["ts"].alias("ts"),
                           F.lit(1).alias("n"), parts[VALID].alias(VALID))
    return _on_bad(decoded, on_bad, "unparseable key-time line")


def keyed_line_rejects(lines: DataFrame, value: str = "value",
                       keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The lines :func:`decode_keyed_lines` cannot parse, unchanged."""
    parts = keyed_line_parts(F.col(value))
    return lines.where(~parts[VALID]).select(*keep, value)
