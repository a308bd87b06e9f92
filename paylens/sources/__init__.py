"""Readers for the landed inputs: typed tables and raw CSV lines."""
