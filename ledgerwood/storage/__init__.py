"""Domain-independent utilities for paths, scratch directories and plain Parquet datasets."""
