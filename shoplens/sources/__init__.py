"""Sources and sinks: declared schemas, table readers, raw export readers, writers."""

from shoplens.sources.tables import ALL_TABLES, SCHEMAS, ShopTables, read_table

__all__ = ["ALL_TABLES", "SCHEMAS", "ShopTables", "read_table"]
