"""Table locations, CSV export loading, JDBC and Parquet sinks."""
