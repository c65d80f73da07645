"""Reading tables, the versioned Parquet table store, and received export files."""
