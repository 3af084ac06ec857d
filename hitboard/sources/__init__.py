"""Log data sources: log files, uploads and Parquet tables."""
