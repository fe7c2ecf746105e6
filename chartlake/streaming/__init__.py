"""Structured Streaming jobs. Each resumes from its checkpoint in the lake and writes every row exactly once."""
