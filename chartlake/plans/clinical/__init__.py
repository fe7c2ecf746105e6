"""Reports on hospital utilization and vital signs."""
