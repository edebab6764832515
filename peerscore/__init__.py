"""Exact similarity search over grouped score vectors, written as Spark jobs.

The library finds people whose assessment scores are close on every dimension
among all attempts of the same test for the same tenant (a *cohort*), keeps the
matches in a salt-partitioned result store, and offers the scans, store
maintenance, reports and streaming variants built around that job.
"""

from peerscore.config import SimilarityConfig

__all__ = ["SimilarityConfig"]
