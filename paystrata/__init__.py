"""A layered payments warehouse on PySpark: staging, star schema, marts and a wide analytic table."""

__version__ = "0.1.0"
