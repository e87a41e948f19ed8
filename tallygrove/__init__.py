"""Text frequency analysis and tree-ensemble classification on Apache Spark."""

__version__ = "0.1.0"
