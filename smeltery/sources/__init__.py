"""Data sources: ingestion of incoming delimited and JSON files, handling schema drift and type mismatches."""
