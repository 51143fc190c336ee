"""DataFrame-to-DataFrame operators: change data, marts, ingestion, quality, profiling, monitoring."""
