"""Data sources and sinks: the CSV staging area, Parquet exports and the warehouse."""
