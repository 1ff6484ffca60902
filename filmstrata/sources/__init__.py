"""Feed definitions and readers for raw source files and Parquet extracts."""
