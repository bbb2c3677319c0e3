"""Full and incremental loads into the warehouse's staging and main tables."""
