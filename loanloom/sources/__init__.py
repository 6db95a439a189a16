"""Source extract readers and Parquet table storage with atomic commits."""
