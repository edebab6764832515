"""Cohort qualification: dimension rule, scale, mean floor and size.

A cohort is every attempt of one (tenant, test). All cohort facts come from a
single grouped aggregation, which Spark pre-aggregates on the map side, so a
cohort holding a large share of all rows never lands whole in one task. The
facts are joined back to the attempts; the facts table has one small row per
cohort, so adaptive execution broadcasts it when its measured size allows and
otherwise splits skewed partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig


def _floor(cfg: SimilarityConfig):
    return F.when(F.col("is_percent"), F.lit(cfg.min_mean_percent)).otherwise(F.lit(cfg.min_mean_ten))


def cohort_facts(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """One row per cohort: size, fewest scores, scale and attempts above each floor.

    ``is_percent`` is decided before any mean filter, so attempts that fail the
    floor still set the scale. A NaN mean passes both floors, as NaN compares
    above every number.
    """
    return (
        attempts.groupBy(*COHORT)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("n_dims").alias("min_dims"),
            F.bool_or("over_scale").alias("is_percent"),
            F.count_if(F.col("mean_score") >= F.lit(cfg.min_mean_percent)).alias("_above_percent"),
            F.count_if(F.col("mean_score") >= F.lit(cfg.min_mean_ten)).alias("_above_ten"),
        )
        .withColumn(
            "eligible",
            F.when(F.col("min_dims") < cfg.min_dims, F.lit(0).cast("bigint"))
            .when(F.col("is_percent"), F.col("_above_percent"))
            .otherwise(F.col("_above_ten")),
        )
        .withColumn("eligible", F.when(F.col("eligible") >= 2, F.col("eligible")).otherwise(F.lit(0).cast("bigint")))
        .drop("_above_percent", "_above_ten")
    )


def group_cohorts(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Size, fewest scores and scale of every cohort with at least one attempt."""
    return cohort_facts(attempts, cfg).select(*COHORT, "attempts", "min_dims", "is_percent")


def kept_cohorts(facts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Cohorts in which every attempt has at least ``min_dims`` scores."""
    return facts.where(F.col("min_dims") >= cfg.min_dims)


def filter_cohort_dims(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Attempts of cohorts whose every attempt has enough scores.

    One short attempt removes its whole cohort, whatever the other means are.
    """
    kept = kept_cohorts(cohort_facts(attempts, cfg), cfg).select(*COHORT)
    return attempts.join(kept, COHORT, "left_semi").select("source_key", *COHORT, "n_dims")


def detect_scale(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Scale of every cohort kept by the dimension rule."""
    return kept_cohorts(cohort_facts(attempts, cfg), cfg).select(*COHORT, "is_percent")


def filter_mean_floor(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Attempts of kept cohorts whose mean reaches the floor of the cohort's scale."""
    kept = kept_cohorts(cohort_facts(attempts, cfg), cfg).select(*COHORT, "is_percent")
    return (
        attempts.join(kept, COHORT)
        .where(F.col("mean_score") >= _floor(cfg))
        .select("source_key", *COHORT, "mean_score", "is_percent")
    )


def filter_cohort_size(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Cohorts with at least two attempts left after the mean floor."""
    return cohort_facts(attempts, cfg).where(F.col("eligible") >= 2).select(*COHORT, "eligible")


def qualify(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT, facts: DataFrame | None = None) -> DataFrame:
    """Eligible attempts with their cohort facts attached.

    Adds ``is_percent``, ``cohort_eligible`` (eligible attempts in the cohort)
    and ``cohort_min_dims`` to each eligible attempt.
    """
    if facts is None:
        facts = cohort_facts(attempts, cfg)
    good = facts.where(F.col("eligible") >= 2).select(
        *COHORT,
        "is_percent",
        F.col("eligible").alias("cohort_eligible"),
        F.col("min_dims").alias("cohort_min_dims"),
    )
    return attempts.join(good, COHORT).where(F.col("mean_score") >= _floor(cfg))


def eligible_attempts(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Attempts that take part in pairing, in the public column layout."""
    return qualify(attempts, cfg).select(
        "source_key", *COHORT, "user_id", "scores", "n_dims", "mean_score", "is_percent"
    )
