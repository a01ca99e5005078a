"""Load reconciliation and data-quality governance on Apache Spark."""

__version__ = "0.1.0"
