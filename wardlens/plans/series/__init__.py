"""Yearly time series analysis for any measure: changes, indexes, gaps, outliers and trends."""
