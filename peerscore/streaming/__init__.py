"""Structured Streaming versions of the similarity job and of load monitoring."""
