"""Publishing: versioned Parquet tables, refresh modes, exports, JDBC load."""
