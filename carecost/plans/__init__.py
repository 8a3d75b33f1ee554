"""Whole jobs and one entry point per named query over a folder of input tables."""
