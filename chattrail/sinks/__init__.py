"""Writers for partitioned Parquet tables and for CSV exports."""
