"""Ingestion of delivered workbooks and sheet rows into the observation store."""
