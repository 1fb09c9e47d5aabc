"""Incremental refresh of stored tables from later deliveries, by school year."""
