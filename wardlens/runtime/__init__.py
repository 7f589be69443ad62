"""Cluster runtime utilities: session setup, shared storage and size limits."""
