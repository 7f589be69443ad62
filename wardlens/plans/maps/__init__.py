"""Map data for region boundaries, and spatial analysis of supply across neighbouring regions."""
