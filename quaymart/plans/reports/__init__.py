"""Analyses built on the published reports and on the current rows of the underlying lake."""
