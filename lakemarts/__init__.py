"""Turn incoming taxi-trip and weather files into tested, query-ready marts with Spark."""

__version__ = "0.1.0"
