"""Sources and sinks: typed Parquet scans and header-addressed CSV."""
from droughtlens.sources.tables import SCHEMAS, Tables, conform, read_table

__all__ = ["SCHEMAS", "Tables", "conform", "read_table"]
