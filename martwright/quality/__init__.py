"""Data quality checks for raw files, incoming drops and the stored star schema."""
