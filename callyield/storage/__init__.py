"""Output storage: Parquet directories, relational databases and shared scratch space."""
