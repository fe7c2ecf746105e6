"""I/O for raw feeds, CSV and Parquet datasets, lake folders and catalog views."""
