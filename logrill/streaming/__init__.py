"""Keyed stream state and checkpointed streaming jobs."""

from logrill.streaming.jobs import EpochTable, ReplayEventTime, StartupFanOut, run_until_caught_up
from logrill.streaming.state import count_window_firings, running_counts_per_row

__all__ = ["EpochTable", "ReplayEventTime", "StartupFanOut", "count_window_firings", "run_until_caught_up",
           "running_counts_per_row"]
