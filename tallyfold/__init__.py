"""Five-minute roll-ups of multi-tenant JSON analytics events, on PySpark."""

__version__ = "0.1.0"
