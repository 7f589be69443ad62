"""Peer comparisons of regions for every measure, breakdown and year."""
