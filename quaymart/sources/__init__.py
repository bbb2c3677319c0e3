"""Table definitions and readers for the data lake."""
