"""Sources and sinks: Parquet tables, CSV hand-off files, JDBC and the warehouse."""
