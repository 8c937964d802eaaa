"""Clickstream and event-log analytics on PySpark, for batch tables and streams."""
