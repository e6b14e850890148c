"""Source tables: declared schemas, readers and validated ingest."""

from giftlens.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
