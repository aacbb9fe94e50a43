"""Order and delivery analytics for a pizza business, on Apache Spark."""

__version__ = "0.1.0"
