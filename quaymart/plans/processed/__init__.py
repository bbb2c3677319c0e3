"""Build the processed layer from incoming data by parsing text records and cleaning the raw tables."""
