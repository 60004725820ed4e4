"""Readers for the raw extracts (CSV files or Parquet tables)."""

from souk.sources.extracts import RawExtracts, read_extract, read_csv_extract, read_parquet_extract, write_csv_extract

__all__ = ["RawExtracts", "read_extract", "read_csv_extract", "read_parquet_extract", "write_csv_extract"]
