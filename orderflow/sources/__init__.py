"""Sources: warehouse tables, the carrier feed landing folder and JDBC reads."""

from orderflow.sources.tables import TABLE_SCHEMAS, BacklogTables, read_table

__all__ = ["TABLE_SCHEMAS", "BacklogTables", "read_table"]
