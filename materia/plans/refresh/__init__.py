"""Pipelines that build complete sets of tables and load them into the warehouse."""
