"""Sources and sinks: stored tables, archived or live topics, message and table writers."""

from tickwright.sources.sinks import write_messages, write_table
from tickwright.sources.tables import read_table, table_path
from tickwright.sources.topic import read_kafka, read_records, read_records_stream

__all__ = [
    "read_kafka",
    "read_records",
    "read_records_stream",
    "read_table",
    "table_path",
    "write_messages",
    "write_table",
]
