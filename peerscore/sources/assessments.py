"""Scans of the wide assessment table.

Every scan is a plain DataFrame filter or projection, so Catalyst pushes it to
the Parquet reader: key ranges and load-time windows become ``PushedFilters``
and only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import DEFAULT, SimilarityConfig
from peerscore.functions.columns import score_columns

#: Identity and load-time columns returned by the row scans.
ROW_COLUMNS = ["row_key", "TENANTID", "TESTID", "USERID", "ETLINSERTTIME"]


def scan_columns(df: DataFrame, columns: Sequence[str] | None, key: str = "row_key") -> DataFrame:
    """Only the named columns, dropping rows that hold none of them.

    A named column the table lacks is simply absent and never fails the read.
    An empty or missing list reads every row and column.
    """
    if not columns:
        return df
    present = [c for c in dict.fromkeys(columns) if c in df.columns and c != key]
    if not present:
        return df.select(key).where(F.lit(False))
    return df.select(key, *present).dropna(how="all", subset=present)


def scan_key_range(df: DataFrame, start: str | None, stop: str | None, key: str = "row_key") -> DataFrame:
    """Rows with ``start <= key < stop`` in byte order; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(key) < F.lit(stop))
    return df.where(cond).select(*ROW_COLUMNS)


def scan_filtered(df: DataFrame, predicate: Column | str | None) -> DataFrame:
    """Rows satisfying a caller-given predicate (null compares as false)."""
    out = df if predicate is None else df.where(predicate)
    return out.select(*ROW_COLUMNS)


def incremental_bounds(days: int, as_of: datetime) -> tuple[str, str]:
    """Text bounds of a load-time window: midnight ``days`` before ``as_of``, and ``as_of`` to the second."""
    lo_day: date = as_of.date() - timedelta(days=days)
    lo = f"{lo_day.isoformat()} 00:00:00.000"
    hi = as_of.strftime("%Y-%m-%d %H:%M:%S") + ".000"
    return lo, hi


def in_window(days: int, as_of: datetime, time_col: str = "ETLINSERTTIME") -> Column:
    """Predicate of the load-time window; byte-order comparison of the stored text."""
    if days <= 0:
        return F.lit(True)
    lo, hi = incremental_bounds(days, as_of)
    t = F.col(time_col)
    return (t >= F.lit(lo)) & (t < F.lit(hi))


def scan_incremental(df: DataFrame, days: int, as_of: datetime, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Rows loaded in the ``days`` before ``as_of``, judged on the load-time text.

    Other formats compare as text too; null times fall outside. ``days <= 0``
    keeps every row. All columns are kept, so the scan composes with other
    predicates and with the similarity job.
    """
    return df.where(in_window(days, as_of, cfg.time_col))


def load_time_quality(df: DataFrame, time_col: str = "ETLINSERTTIME") -> DataFrame:
    """Rows per load-time format class, with the smallest and largest text of each."""
    t = F.col(time_col)
    cls = (
        F.when(t.isNull(), "null")
        .when(t == "", "empty")
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"), "millis")
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), "seconds")
        .otherwise("other")
    )
    return (
        df.select(cls.alias("class"), t.alias("t"))
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("t").alias("first_value"), F.max("t").alias("last_value"))
    )


def wide_to_cells(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """One row per non-null score cell: ``row_key``, ``qualifier``, raw ``value``.

    A row-local unpivot (no shuffle).
    """
    cols = score_columns(df.columns, cfg.dim_prefix)
    return (
        df.unpivot([cfg.key_col], cols, "qualifier", "value")
        .where(F.col("value").isNotNull())
        .select(F.col(cfg.key_col).alias("row_key"), "qualifier", "value")
    )


def score_cells(df: DataFrame, cfg: SimilarityConfig = DEFAULT, extra: Sequence[str] = ()) -> DataFrame:
    """Long form of the score cells with parsed values and chosen identity columns."""
    cols = score_columns(df.columns, cfg.dim_prefix)
    return (
        df.unpivot([cfg.key_col, *extra], cols, "dimension", "value")
        .where(F.col("value").isNotNull())
        .withColumn("score", F.trim("value").try_cast("double"))
    )
