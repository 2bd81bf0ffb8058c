"""Test helpers: data directories, assertions and pure Python reference readers."""
