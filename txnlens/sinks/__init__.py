"""Writers: lossless CSV / JSON / Parquet files, report exports, catalog views and JDBC tables."""
