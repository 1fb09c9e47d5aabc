"""The star schema: staged value parsing, five dimensions, four facts and their constraints."""
