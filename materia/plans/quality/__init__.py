"""Data profiling and key integrity reports for the raw row tables."""
