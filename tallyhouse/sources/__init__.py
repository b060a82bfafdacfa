"""Data sources and sinks: CSV drop directories, exported feed tables and lake tables."""
