"""A Spark school reporting warehouse that loads text extracts into a validated star schema."""

__version__ = "0.1.0"
