"""Vehicle positions and trips from the archived telemetry topics.

A record is a JSON object or comma- or tab-separated text; both give the same
six fields.  Records that are no position go to a reject table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logrill.functions.records import json_field_map, message_text, parse_once
from logrill.operators.scan import running_max
from logrill.plans.archive import TABLE
from logrill.session import ensure_parse_settings, work_dir
from logrill.sources.tables import read_table

FIELDS = ("plate", "lat", "lon", "speed", "heading", "gps_ms")
MEASURES = ("lat", "lon", "speed", "heading")
EARTH_RADIUS_KM = 6371.0
TRIP_GAP_MS = 1_800_000


def decode_positions(messages: DataFrame) -> DataFrame:
    """The messages with their six fields typed, and ``is_position``.

    A position has a plate, a time in digits, and measures that are decimal
    numbers or missing.  Empty and null fields are missing.
    """
    ensure_parse_settings(messages.sparkSession)
    text = message_text(F.col("value"))
    parsed = messages.withColumn("_json", parse_once(text)).withColumn("_map", json_field_map(text, F.col("_json")))
    parts = F.split(text, "[,\t]", -1)
    fields = {name: F.nullif(F.when(F.col("_map").isNotNull(), F.col("_map")[name]).otherwise(F.get(parts, F.lit(i))),
                             F.lit("")) for i, name in enumerate(FIELDS)}
    parsed = parsed.select(*messages.columns, F.struct(*[value.alias(name) for name, value in fields.items()]).alias("_text"))
    time = F.when(F.col("_text.gps_ms").rlike(r"^[0-9]+\z"), F.col("_text.gps_ms").try_cast("bigint"))
    valid = F.col("_text.plate").isNotNull() & time.isNotNull()
    for name in MEASURES:
        valid &= F.coalesce(F.col(f"_text.{name}").rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.lit(True))
    return parsed.select(*messages.columns, F.col("_text.plate").alias("plate"), time.alias("gps_ms"),
                         *[F.col(f"_text.{name}").try_cast("double").alias(name) for name in MEASURES],
                         valid.alias("is_position"))


def distinct_positions(decoded: DataFrame) -> DataFrame:
    """One row for each plate and time: the first to arrive."""
    first = F.min_by(F.struct(*MEASURES), F.struct("arrival_time", "topic", "partition", "offset"))
    return decoded.where("is_position").groupBy("plate", "gps_ms").agg(first.alias("first")).select(
        "plate", "gps_ms", "first.*")


def vehicle_positions_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the positions into ``out/positions`` and the other messages into ``out/rejects``;
    return the positions.  Without ``out`` both land in the shared work folder."""
    out = out or work_dir(spark, "vehicle-positions")
    decoded = decode_positions(read_table(spark, folder, TABLE))
    distinct_positions(decoded).write.mode("overwrite").parquet(f"{out}/positions")
    decoded.where("NOT is_position").select("topic", "partition", "offset", "value") \
        .write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/positions")


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on a sphere between two places in degrees."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(
        F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def trips(positions: DataFrame, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Each plate's positions cut wherever more than ``gap_ms`` lies between two of them.

    Scans run in blocks of time, so a vehicle with much of the data keeps no
    single task busy.
    """
    order = ["gps_ms", "plate"]
    placed = positions.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    placed = placed.withColumn("here", F.struct("gps_ms", "lat", "lon"))
    rows = running_max(placed, ["plate"], order, "here", "last", before_row=True)
    starts = F.col("last").isNull() | (F.col("gps_ms") - F.col("last.gps_ms") > gap_ms)
    km = F.when(starts, 0.0).otherwise(great_circle_km(F.col("last.lat"), F.col("last.lon"), F.col("lat"), F.col("lon")))
    rows = rows.select("plate", "gps_ms", "speed", km.alias("km"), F.when(starts, F.col("gps_ms")).alias("start"))
    return (running_max(rows, ["plate"], order, "start", "start_ms").groupBy("plate", "start_ms")
            .agg(F.max("gps_ms").alias("end_ms"), F.count(F.lit(1)).alias("positions"), F.sum("km").alias("km"),
                 F.max("speed").alias("max_speed")))


def vehicle_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """How long, how far and how fast each trip was."""
    return trips(distinct_positions(decode_positions(read_table(spark, folder, TABLE))))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the table ``archive_messages``.

_TEXTS = ", ".join(
    f"""nullif(CASE WHEN is_object THEN (SELECT CASE type WHEN 'VARCHAR' THEN json_extract_string(value, '$') WHEN 'NULL' THEN NULL
        ELSE CAST(value AS VARCHAR) END FROM json_each(object) WHERE key = '{name}' ORDER BY id DESC LIMIT 1)
        ELSE string_split(replace(body, chr(9), ','), ',')[{i + 1}] END, '') AS {name}""" for i, name in enumerate(FIELDS))
_MEASURES = ", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in MEASURES)
_NUMBERS = " AND ".join(f"coalesce(regexp_full_match({name}, '-?[0-9]+([.][0-9]+)?'), true)" for name in MEASURES)

POSITIONS_SQL = f"""
    SELECT plate, TRY_CAST(gps_ms AS BIGINT) AS gps_ms, {_MEASURES}
    FROM (SELECT arrival_time, topic, partition, "offset", {_TEXTS}
          FROM (SELECT *, value AS body, CASE WHEN is_object THEN value ELSE '{{}}' END AS object
                FROM (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END
                                AS is_object FROM archive_messages)))
    WHERE plate IS NOT NULL AND regexp_full_match(gps_ms, '[0-9]+') AND TRY_CAST(gps_ms AS BIGINT) IS NOT NULL AND {_NUMBERS}
    QUALIFY row_number() OVER (PARTITION BY plate, CAST(gps_ms AS BIGINT) ORDER BY arrival_time, topic, partition, "offset") = 1
"""

TRIPS_SQL = f"""
    WITH steps AS (
        SELECT *, lag(gps_ms) OVER w AS t, lag(lat) OVER w AS a, lag(lon) OVER w AS o FROM ({POSITIONS_SQL})
        WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 WINDOW w AS (PARTITION BY plate ORDER BY gps_ms)),
    cut AS (SELECT *, t IS NULL OR gps_ms - t > {TRIP_GAP_MS} AS starts FROM steps),
    numbered AS (SELECT *, max(CASE WHEN starts THEN gps_ms END) OVER (PARTITION BY plate ORDER BY gps_ms) AS start_ms FROM cut)
    SELECT plate, start_ms, max(gps_ms) AS end_ms, count(*) AS positions,
           sum(CASE WHEN starts THEN 0 ELSE 2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(lat - a) / 2), 2)
               + cos(radians(a)) * cos(radians(lat)) * pow(sin(radians(lon - o) / 2), 2))) END) AS km, max(speed) AS max_speed
    FROM numbered GROUP BY plate, start_ms
"""
