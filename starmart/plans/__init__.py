"""Whole jobs over a folder of source tables."""
