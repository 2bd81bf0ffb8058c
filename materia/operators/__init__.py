"""Generic DataFrame operators with no drug-specific logic."""
