"""Composed jobs: one function per published query, the full run and publishing."""
