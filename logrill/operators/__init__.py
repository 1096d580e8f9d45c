"""DataFrame transforms: decoding, routing, ordered scans, windows, text and log lines."""

from logrill.operators.decode import decode_keyed_lines, decode_startup, startup_rejects
from logrill.operators.logs import add_lines, change_lines, delete_lines, derive_fields, extract_fields, rewrite, search
from logrill.operators.routing import co_map, key_partition, select_tag, tag_channel, tag_rows, union_streams
from logrill.operators.scan import gap_sessions, prefix_max_before, running_count, running_total
from logrill.operators.windows import (
    count_windows, event_time_windows, replay_watermark, sessions, sliding_counts, tumbling_counts)

__all__ = ["add_lines", "change_lines", "co_map", "count_windows", "decode_keyed_lines", "decode_startup",
           "delete_lines", "derive_fields", "event_time_windows", "extract_fields", "gap_sessions",
           "key_partition", "prefix_max_before", "replay_watermark", "rewrite", "running_count", "running_total",
           "search", "select_tag", "sessions", "sliding_counts", "startup_rejects", "tag_channel", "tag_rows",
           "tumbling_counts", "union_streams"]
