"""Ingest delivered CSV files into string-typed staging tables and profile the incoming data."""
