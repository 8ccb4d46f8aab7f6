"""Sources and sinks: Parquet folders, CSV files and JDBC databases."""
