"""Data sources and sinks: Parquet inputs, CSV exports, the table store and scratch storage."""
