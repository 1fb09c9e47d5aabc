"""Metrics for the dashboard pages. None double-counts a rollup row with its detail rows."""
