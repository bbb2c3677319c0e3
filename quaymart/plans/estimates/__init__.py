"""Sketch-based estimates and exact percentiles for groups too large to sort or count in a single task."""
