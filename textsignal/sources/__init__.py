"""Input readers and output sinks."""

from textsignal.sources.sinks import TableStore, try_read, write_report, write_table
from textsignal.sources.tables import (
    InputTables,
    POST_ARCHIVE_SCHEMA,
    read_lookup,
    read_post_archive,
    read_prices,
    read_scores,
    table_path,
)

__all__ = [
    "InputTables", "POST_ARCHIVE_SCHEMA", "TableStore", "read_lookup",
    "read_post_archive", "read_prices", "read_scores", "table_path",
    "try_read", "write_report", "write_table",
]
