"""Column-level functions: text cleanup, recodes, matching keys and lookups."""
