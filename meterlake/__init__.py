"""Cost, latency and reliability analytics for language-model calls, on Apache Spark."""

__version__ = "0.1.0"
