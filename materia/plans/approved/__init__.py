"""Approved drugs: products, patents and exclusivities."""
