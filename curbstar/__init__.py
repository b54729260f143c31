"""Build, maintain and analyse a star schema of parking tickets with PySpark."""

__version__ = "0.2.0"
