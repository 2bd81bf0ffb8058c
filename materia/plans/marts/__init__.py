"""Data marts: narrow, pre-joined tables for reporting."""
