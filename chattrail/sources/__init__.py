"""Readers for log files, CSV exports and the Parquet archives that hold them."""
