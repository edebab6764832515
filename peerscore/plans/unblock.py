"""Cohorts that lose matches to a few odd attempts.

A single attempt with too few scores removes its whole cohort, and one high score puts a
ten-point cohort on the hundred-point scale, where nobody reaches the mean floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import closeness, pairs


def unblock_cohorts(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Cohorts that would gain matches without their short, or short and high, attempts.

    Only cohorts that have such attempts beside others are paired, and only once: each
    attempt knows whether it would be eligible without the short ones, and without both.
    """
    short = F.col("n_dims") < cfg.min_dims
    high = ~short & F.col("over_scale")
    marked = attempts.withColumns({"short": short, "high": high})
    facts = marked.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("short").alias("short_attempts"),
        F.count_if("high").alias("high_attempts"),
    )
    mixed = facts.where("short_attempts > 0 or high_attempts between 1 and attempts - 1")
    floor = F.when(F.col("high_attempts") > 0, cfg.min_mean_percent).otherwise(cfg.min_mean_ten)
    rest = (
        marked.join(mixed, COHORT)
        .where(~F.col("short"))
        .withColumn("as_scaled", F.col("mean_score") >= floor)
        .withColumn("as_ten", ~F.col("high") & (F.col("mean_score") >= cfg.min_mean_ten))
        .where("as_scaled or as_ten")
    )
    found = closeness.close_pairs(rest, cfg, carry=("as_scaled", "as_ten")).where(
        "(left_as_scaled and right_as_scaled) or (left_as_ten and right_as_ten)"
    )
    scored = found.withColumn("similarity", pairs.similarity_of(F.col("distance"), cfg.decay))
    gained = (
        pairs.keep_similar(scored, cfg.min_similarity)
        .groupBy(*COHORT)
        .agg(
            F.count_if(F.expr("left_as_scaled and right_as_scaled")).alias("without_short"),
            F.count_if(F.expr("left_as_ten and right_as_ten")).alias("without_both"),
        )
    )
    now = F.when(F.col("short_attempts") > 0, F.lit(0).cast("bigint")).otherwise(F.col("without_short"))
    losing = mixed.join(gained, COHORT).withColumn("matches", now)
    losing = losing.where("without_short > matches or without_both > matches")
    odd = marked.join(losing.select(*COHORT, (F.col("without_both") > F.col("without_short")).alias("both")), COHORT)
    keys = odd.where("short or (high and both)").groupBy(*COHORT).agg(F.array_sort(F.collect_list("source_key")).alias("set_aside"))
    columns = ["attempts", "short_attempts", "high_attempts", "matches", "without_short", "without_both", "set_aside"]
    return losing.join(keys, COHORT).select(*COHORT, *columns)
