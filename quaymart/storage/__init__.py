"""Output storage: Parquet directories, catalog tables and versioned tables."""
