"""Writers: Parquet folders, partitioned Parquet and typed catalog tables."""
