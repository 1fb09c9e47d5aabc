"""Data quality checks on staging and the star schema. Failures are reported but non-blocking."""
