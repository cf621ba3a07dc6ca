"""Writers: file exports, report tables (Parquet folders or JDBC) and quarantine."""
