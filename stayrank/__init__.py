"""Feature engineering, learning to rank and auditing for hotel search logs, on Spark."""

__version__ = "0.1.0"
