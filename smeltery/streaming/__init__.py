"""Incremental Structured Streaming jobs. Each processes the available data, stops, and resumes on the next run."""
