"""Sources and sinks: CSV scans, ingest transforms and staging tables."""
