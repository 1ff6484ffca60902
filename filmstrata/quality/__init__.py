"""Data quality checks and repairs for source files, feed values, duplicates and the stored star schema."""
