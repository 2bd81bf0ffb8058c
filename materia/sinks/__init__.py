"""Writers for files, warehouse schemas and keyed tables that support upserts."""
