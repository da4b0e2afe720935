"""Sources and sinks: tables, framed JSON logs, change-data envelopes, lake and database sinks."""

from tidemark.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
