"""Data quality checks: profiling, plausibility, consistency and label repair."""
