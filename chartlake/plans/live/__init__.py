"""Streaming jobs that process all available data in the raw tables and return the stored output."""
