"""Data sinks: Parquet output folders, the run log that tracks them, and table updates."""
