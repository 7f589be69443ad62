"""Column expressions: cell parsing, rounding, display formats and geometry."""
