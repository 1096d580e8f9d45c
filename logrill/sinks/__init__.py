"""Writers and payloads: lines, archives, per-key folders, hash, index, topic and table sinks."""

from logrill.sinks.files import labelled_line, read_archive, write_archive, write_grouped_by_key, write_lines
from logrill.sinks.services import (
    append_jdbc, append_to_table, hash_entries, index_documents, key_count_payloads, send_in_bulks, write_topic)

__all__ = ["append_jdbc", "append_to_table", "hash_entries", "index_documents", "key_count_payloads",
           "labelled_line", "read_archive", "send_in_bulks", "write_archive", "write_grouped_by_key",
           "write_lines", "write_topic"]
