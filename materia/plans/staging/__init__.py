"""Validation, type conversion and loading of tables staged as CSV."""
