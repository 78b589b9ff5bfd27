"""Data sources and sinks: Parquet directories, the paginated feed and JDBC databases."""
