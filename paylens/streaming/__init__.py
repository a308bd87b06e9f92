"""Structured Streaming versions of the cleaning, fact and report jobs."""
