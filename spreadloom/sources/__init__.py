"""Data sources and sinks: input tables, raw file storage, downloads and versioned tables."""
