"""Initial inspection of downloaded files."""
