"""Sinks for bucketed and partitioned Parquet tables, published atomically."""
