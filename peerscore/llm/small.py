"""Joins with tables that are usually small, such as one row per language or source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

BROADCAST_ROWS = 50_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table, computed once, and marked for broadcast if it has at most ``rows`` rows.

    Larger tables are left to Spark, which then joins by shuffling. For rows of a few
    numbers or short names.
    """
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= rows else table
