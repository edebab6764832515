"""The long cell export: one row per cell version of an attempt.

Only column family ``0`` holds attempts. The newest version of each cell
counts; exact repeated rows collapse. Both reductions are grouped
aggregations with map-side combining; an attempt's cells are bounded by the
number of columns, so collecting them per row key is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.config import DEFAULT, SimilarityConfig

IDENTITY_QUALIFIERS = ["TENANTID", "TESTID", "USERID", "ETLINSERTTIME"]


def latest_cells(cells: DataFrame, family: str = "0") -> DataFrame:
    """Newest version of each (row_key, qualifier) of one family."""
    return (
        cells.where(F.col("family") == family)
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", "cell_ts").alias("value"), F.max("cell_ts").alias("cell_ts"))
    )


def cells_to_attempts(latest: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """One wide attempt row per row key, scores as raw texts in byte order of qualifier."""
    q = F.col("qualifier")
    idents = [F.max(F.when(q == name, F.col("value"))).alias(name) for name in IDENTITY_QUALIFIERS]
    dims = F.collect_list(F.when(q.startswith(cfg.dim_prefix), F.struct(F.encode(q, "UTF-8").alias("k"), "value")))
    return (
        latest.groupBy("row_key")
        .agg(*idents, F.array_sort(dims).alias("_dims"))
        .select("row_key", *IDENTITY_QUALIFIERS, F.transform("_dims", lambda s: s["value"]).alias("scores"))
    )
