"""Feature log, continuous training and continuous scoring on Apache Spark."""

__version__ = "0.2.0"
