"""Shape of the physical plans: scans are pruned and batch jobs stay in the JVM."""

import re

import pytest

from logrill.plans import startup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(startup.startup_tumbling_counts_job(spark, sf_small))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_json_is_parsed_once_per_message(spark, sf_small):
    plan = _plan(startup.parse_startup_logs(spark, sf_small))
    assert plan.count("from_json") == 1 and "parseJson" not in plan


def test_decoding_runs_compiled(spark, sf_small, capsys):
    """The JVM never compiles a method of more than 8,000 bytes."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        startup.parse_startup_logs(spark, sf_small).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8_000


def test_running_counts_have_no_single_partition_window(spark, sf_small):
    df = startup.channel_count_every_row(spark, sf_small)
    plan = _plan(df)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
