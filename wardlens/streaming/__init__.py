"""Structured Streaming jobs that process incoming workbooks and corrections."""
