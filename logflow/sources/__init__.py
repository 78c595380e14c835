"""Readers for the landing tables and the log topic, batch and streaming."""

from logflow.sources.tables import read_table
from logflow.sources.streams import read_topic_stream, read_table_stream

__all__ = ["read_table", "read_topic_stream", "read_table_stream"]
