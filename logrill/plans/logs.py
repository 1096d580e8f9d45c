"""Service log processing: field extraction, search, masking and clean-up.

Each function reads the ``server_log_lines`` table (one row per line of every
log file, with its path and line number) and returns rows of the same grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logrill.functions.fields import COMMA, SPACE_OR_COMMA
from logrill.operators.logs import delete_lines, derive_fields, entry_traces, extract_fields, rewrite, search
from logrill.sources.tables import read_table
from logrill.sources.text import read_text_tree

TABLE = "server_log_lines"
POSITION = ("path", "line_no")

DEVICE_ID = r"mid_[0-9]+"         # device ids to mask
DEVICE_MASK = "mid_*"
STACK_FRAME = r"^\tat "            # stack-frame lines of an exception

# client word word [day/month/year:time offset] "method target protocol" status size; the offset is 18 hours at most
REQUEST = (r'^([^ "]+) [^ "]+ [^ "]+ \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}(?::[0-9]{2}){3}) '
           r'([+-])(?=0[0-9]|1[0-7]|1800)([0-9]{2})([0-5][0-9])\] "[^ "]+ ([^ "?]*)(?<!")[^ "]* [^ "]+" ([0-9]{3}) ([0-9]+|-)\z')


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def log_extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields 1 and 4 of every line, blank-separated."""
    return extract_fields(log_lines(spark, folder), [1, 4])


def log_extract_multi_delim(spark: SparkSession, folder: str) -> DataFrame:
    """Fields 1 and 2 of every line, split at each space or comma."""
    return extract_fields(log_lines(spark, folder), [1, 2], separator=SPACE_OR_COMMA)


def log_extract_comma_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields 1 and 2 of every line, comma-separated."""
    return extract_fields(log_lines(spark, folder), [1, 2], separator=COMMA)


def log_derive_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field 1, field 1 plus one as a number, and field 1 quoted."""
    return derive_fields(log_lines(spark, folder), 1)


def log_search_invert(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not contain DEBUG."""
    return search(log_lines(spark, folder), "DEBUG", invert=True).select(*POSITION, "value")


def log_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with device ids masked."""
    return rewrite(log_lines(spark, folder), DEVICE_ID, DEVICE_MASK).select(*POSITION, "value")


def log_delete_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line except stack frames."""
    return delete_lines(log_lines(spark, folder), STACK_FRAME).select(*POSITION, "value")


def search_log_tree(spark: SparkSession, root: str, text: str = "ERROR") -> DataFrame:
    """Lines containing ``text`` in every file below ``root``, recursively:
    ``path`` (relative to ``root``), ``line_no``, ``value``."""
    lines = read_text_tree(spark, root, strip_cr=False).withColumnRenamed("file_path", "path")
    return search(lines, text).select(*POSITION, "value")


def error_traces(spark: SparkSession, root: str) -> DataFrame:
    """Every ERROR entry in every file below ``root``, recursively, with the
    exception and stack lines that follow it."""
    lines = read_text_tree(spark, root, strip_cr=False).withColumnRenamed("file_path", "path")
    return entry_traces(lines, "ERROR")


def table_error_traces(spark: SparkSession, folder: str) -> DataFrame:
    """The same from the table of log lines."""
    return entry_traces(log_lines(spark, folder), "ERROR")


def access_traffic_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct clients, server failures and bytes sent, per endpoint and hour (UTC)."""
    part = {name: F.regexp_extract("value", REQUEST, i + 1) for i, name in enumerate(
        ["client", "time", "sign", "hours", "minutes", "endpoint", "status", "size"])}
    shift = (part["hours"].cast("int") * 60 + part["minutes"].cast("int")) * F.when(part["sign"] == "-", -60).otherwise(60)
    seconds = F.unix_seconds(F.try_to_timestamp(part["time"], F.lit("dd/MMM/yyyy:HH:mm:ss"))) - shift
    requests = log_lines(spark, folder).where(F.col("value").rlike(REQUEST)).select(
        part["endpoint"].alias("endpoint"), (F.floor(seconds / 3600) * 3_600_000).alias("hour_start_ms"),
        part["client"].alias("client"), part["status"].startswith("5").alias("failed"),
        F.when(part["size"] == "-", 0).otherwise(part["size"].try_cast("bigint")).alias("size"))
    return (requests.where("hour_start_ms IS NOT NULL AND size IS NOT NULL").groupBy("endpoint", "hour_start_ms")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"),
                 F.count_if("failed").alias("failures"), F.sum("size").alias("bytes")))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the table ``server_log_lines``.

_BLANK_FIELDS = "regexp_split_to_array(trim(value, ' ' || chr(9)), '[ \t]+')"

EXTRACT_FIELDS_SQL = f"""
    SELECT path, line_no, coalesce(f[1], '') || ' ' || coalesce(f[4], '') AS out
    FROM (SELECT path, line_no, {_BLANK_FIELDS} AS f FROM server_log_lines)
"""

EXTRACT_MULTI_DELIM_SQL = """
    SELECT path, line_no, coalesce(f[1], '') || ' ' || coalesce(f[2], '') AS out
    FROM (SELECT path, line_no, regexp_split_to_array(value, '[ ,]') AS f FROM server_log_lines)
"""

EXTRACT_COMMA_FIELDS_SQL = """
    SELECT path, line_no, coalesce(f[1], '') || ' ' || coalesce(f[2], '') AS out
    FROM (SELECT path, line_no, string_split(value, ',') AS f FROM server_log_lines)
"""

DERIVE_FIELDS_SQL = f"""
    SELECT path, line_no, f1,
           CASE WHEN x = floor(x) THEN CAST(CAST(x AS BIGINT) AS VARCHAR) ELSE printf('%.6g', x) END AS plus_one,
           '"' || f1 || '"' AS quoted
    FROM (SELECT path, line_no, f1,
                 coalesce(TRY_CAST(regexp_extract(f1, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE), 0)
                 + 1 AS x
          FROM (SELECT path, line_no, coalesce(({_BLANK_FIELDS})[1], '') AS f1 FROM server_log_lines))
"""

SEARCH_SQL = "SELECT path, line_no, value FROM server_log_lines WHERE contains(value, 'ERROR')"

SEARCH_INVERT_SQL = "SELECT path, line_no, value FROM server_log_lines WHERE NOT contains(value, 'DEBUG')"

REWRITE_SQL = """
    SELECT path, line_no, regexp_replace(value, 'mid_[0-9]+', 'mid_*', 'g') AS value FROM server_log_lines
"""

DELETE_LINES_SQL = """
    SELECT path, line_no, value FROM server_log_lines WHERE NOT starts_with(value, chr(9) || 'at ')
"""

ERROR_TRACES_SQL = """
    SELECT path, min(line_no) AS line_no, arg_min(value, line_no) AS value, count(*) AS n_lines,
           coalesce(string_agg(value, chr(10) ORDER BY line_no) FILTER (WHERE line_no > entry), '') AS trace
    FROM (SELECT *, max(CASE WHEN starts THEN line_no END) OVER (PARTITION BY path ORDER BY line_no) AS entry
          FROM (SELECT *, regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ') AS starts
                FROM server_log_lines))
    WHERE entry IS NOT NULL GROUP BY path, entry
    HAVING split_part(arg_min(value, line_no), ' ', 3) = 'ERROR'
"""

ACCESS_TRAFFIC_SQL = r"""
    SELECT split_part(r.target, '?', 1) AS endpoint, epoch_ms(date_trunc('hour', t - to_minutes(
               CAST(r.sign || '1' AS INTEGER) * (CAST(r.hours AS INTEGER) * 60 + CAST(r.minutes AS INTEGER))))) AS hour_start_ms,
           count(*) AS requests, count(DISTINCT r.client) AS clients,
           count(*) FILTER (WHERE r.status BETWEEN '500' AND '599') AS failures,
           CAST(sum(CASE WHEN r.size = '-' THEN 0 ELSE TRY_CAST(r.size AS BIGINT) END) AS BIGINT) AS bytes
    FROM (SELECT r, TRY_STRPTIME(r.time, '%d/%b/%Y:%H:%M:%S') AS t
          FROM (SELECT regexp_extract(value, '^([^ "]+) [^ "]+ [^ "]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] "[^ "]+ ([^ "]+) [^ "]+" ([0-9]{3}) ([0-9]+|-)$',
                       ['client', 'time', 'sign', 'hours', 'minutes', 'target', 'status', 'size']) AS r FROM server_log_lines)
          WHERE r.client <> '' AND r.hours || r.minutes <= '1800')
    WHERE t IS NOT NULL AND (r.size = '-' OR TRY_CAST(r.size AS BIGINT) IS NOT NULL) GROUP BY ALL
"""
