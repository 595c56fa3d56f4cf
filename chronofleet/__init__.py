"""PySpark event-time analytics for a device fleet's action and status streams."""

__version__ = "0.1.0"
