"""Readers: topics, text-file trees and line streams, escaped-delimited lines, tables."""
from logrill.sources.tables import read_table, spread
from logrill.sources.topic import TopicSource, as_text_messages, table_topic

__all__ = ["TopicSource", "as_text_messages",
           "read_table", "spread", "table_topic"]
