"""Results do not depend on the session time zone."""

import pytest

from logrill.plans import  startup, streams


def test_streamed_hours_equal_batch_replay(spark, sf_small):
    key = lambda r: (str(r.ch), r.window_start_ms)
    streamed = sorted(streams.startup_event_time_hourly_counts(spark, sf_small).collect(), key=key)
    batch = sorted(startup.startup_event_time_hourly_counts(spark, sf_small).collect(), key=key)
    assert [tuple(r) for r in streamed] == [tuple(r) for r in batch]
