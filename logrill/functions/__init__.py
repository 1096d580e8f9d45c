"""Column expressions: tokens, records and JSON, dates, bucket labels, log fields."""
from logrill.functions.dates import format_datetime, parse_export_datetime, week_fields
from logrill.functions.fields import format_general, leading_number, pick_fields
from logrill.functions.records import json_field_map, record_json, startup_record_columns
from logrill.functions.text import keyed_line_parts, space_tokens, strip_carriage_return, word_tokens

__all__ = ["format_datetime", "format_general", "json_field_map",
           "keyed_line_parts", "leading_number", "parse_export_datetime", "pick_fields", "record_json",
           "space_tokens", "startup_record_columns", "strip_carriage_return", "week_fields",
           "word_tokens"]
