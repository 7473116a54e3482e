"""Data sources and sinks: Parquet inputs, landed files, the warehouse, the catalog and JDBC."""
