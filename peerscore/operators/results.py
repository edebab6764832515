"""Result rows as stored: salted keys and percent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.functions.columns import percent_label, salt_of

RESULT_COLUMNS = [
    "salt",
    "row_key",
    "tenant_id",
    "test_id",
    "user_id",
    "other_user_id",
    "similarity",
    "similarity_text",
]


def format_results(resolved: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Stored rows: ``salt_tenant_test_user_other`` keys and labels such as ``96.15384615384615%``.

    Keys stay unique while ids contain no ``_``.
    """
    salt = salt_of(F.col("tenant_id"), cfg.salt_buckets)
    return resolved.select(
        salt.alias("salt"),
        F.concat_ws("_", salt, *COHORT, "user_id", "other_user_id").alias("row_key"),
        *COHORT,
        "user_id",
        "other_user_id",
        "similarity",
        percent_label(F.col("similarity")).alias("similarity_text"),
    )


def tenant_salt(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """The storage salt of every distinct tenant of an assessment table."""
    tenants = df.where(F.col(cfg.tenant_col).isNotNull()).select(F.col(cfg.tenant_col).alias("tenant_id")).distinct()
    return tenants.select("tenant_id", salt_of(F.col("tenant_id"), cfg.salt_buckets).alias("salt"))
