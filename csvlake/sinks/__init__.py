"""Writers: gzip CSV, gzip Parquet, gzip packed records and catalog tables."""
