"""PySpark warehouse loads and reports for an electric utility."""

__version__ = "0.1.0"
