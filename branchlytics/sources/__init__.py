"""Table sources (schema-enforcing readers) and sinks (writers)."""

from branchlytics.sources.tables import ALL_TABLES, SCHEMAS, load, table_path

__all__ = ["ALL_TABLES", "SCHEMAS", "load", "table_path"]
