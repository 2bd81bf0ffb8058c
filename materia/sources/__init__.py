"""Readers for stored tables, download folders and landed file formats."""
