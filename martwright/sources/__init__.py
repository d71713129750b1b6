"""Data sources: dated directories of CSV files, tables of raw lines, and Parquet archives."""
