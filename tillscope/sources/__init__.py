"""Reading and writing the tables: declared schemas, raw readers and sinks."""

from tillscope.sources.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from tillscope.sources.tables import RawTables, read_raw_table, read_raw_tables
from tillscope.sources.sinks import write_table, read_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLE_NAMES", "RawTables", "read_raw_table", "read_raw_tables",
           "write_table", "read_table"]
