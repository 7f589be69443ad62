"""Spark pipelines that turn hospital statistics workbooks into indicators, findings and maps."""

__version__ = "0.1.0"
