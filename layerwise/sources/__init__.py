"""Readers for the raw extracts: stored Parquet tables and CSV exports."""
from layerwise.sources.raw import RawTables, read_raw, with_row_position

__all__ = ["RawTables", "read_raw", "with_row_position"]
