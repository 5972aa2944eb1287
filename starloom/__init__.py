"""A Spark retail sales warehouse that builds a validated star schema and reports from raw feeds."""

__version__ = "0.1.0"
