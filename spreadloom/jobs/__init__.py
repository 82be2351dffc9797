"""Multi-step jobs that maintain tables in a caller-specified directory."""
