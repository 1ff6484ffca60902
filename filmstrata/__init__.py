"""A Spark lakehouse for the feeds of a film and television catalogue."""

__version__ = "0.1.0"
