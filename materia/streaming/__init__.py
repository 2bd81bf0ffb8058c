"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and a folder for its table and checkpoint, processes all
available data, and returns the table. Rerunning with the same folder processes only new data.
Rows can arrive months late and must not be dropped, so there are no watermarks. State is stored
on disk in RocksDB, with one small row per key.
"""
