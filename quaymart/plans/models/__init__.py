"""Models trained on historical lake data: delivery time, return risk and order volume."""
