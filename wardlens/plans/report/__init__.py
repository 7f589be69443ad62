"""The published report: findings, chart datasets, display text and dashboard views."""
