"""Jobs that apply incremental updates to stored tables without reloading the feeds."""
