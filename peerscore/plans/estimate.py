"""Estimated match counts per cohort, from a sample where that is good enough.

In a large cohort a random sample of attempts is compared with everyone. How much the
number of matches differs from one sampled attempt to the next tells how far off the
estimate may be. Cohorts whose estimate is not safely within the tolerance, as those with
few matches, are counted in full; their joins have few results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import pairs
from peerscore.session import cut_lineage

#: Attempts that are sampled in a large cohort, on average.
SAMPLE = 4000
#: Largest relative error that an estimate should have, and the standard errors that must fit into it.
TOLERANCE = 0.1
SAFETY = 4.0


def _counts(qualified: DataFrame, rate, cfg: SimilarityConfig) -> DataFrame:
    """Matches per cohort whose first attempt is in the sample, and the sum of their squares by attempt."""
    chosen = F.shiftrightunsigned(F.xxhash64("source_key"), 11) / F.lit(float(1 << 53)) < rate
    found = pairs.candidate_pairs(
        qualified.withColumn("_chosen", chosen), cfg, carry=("_chosen",), different_users=True, first=F.col("_chosen")
    )
    matches = pairs.keep_similar(pairs.score_pairs(found, cfg), cfg.min_similarity)
    per_attempt = matches.groupBy(*COHORT, "first_key").agg(F.count(F.lit(1)).alias("n"))
    return per_attempt.groupBy(*COHORT).agg(F.sum("n").alias("hits"), F.sum(F.col("n") * F.col("n")).alias("squares"))


def estimate_match_counts(qualified: DataFrame, cfg: SimilarityConfig = DEFAULT, sample: int = SAMPLE) -> DataFrame:
    """tenant_id, test_id, eligible and estimated_pairs for every cohort with eligible attempts.

    Cohorts of up to ``sample`` eligible attempts are counted exactly.
    """
    rate = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("cohort_eligible"))
    cohorts = qualified.groupBy(*COHORT).agg(F.max("cohort_eligible").alias("cohort_eligible"))
    error = F.sqrt((1 - rate) * F.coalesce("squares", F.lit(0))) / rate
    first = cut_lineage(
        cohorts.join(_counts(qualified, rate, cfg), COHORT, "left")
        .withColumn("estimate", F.coalesce("hits", F.lit(0)) / rate)
        .withColumn("safe", (rate == 1) | ((F.col("estimate") > 0) & (SAFETY * error <= TOLERANCE * F.col("estimate"))))
    )
    unsure = first.where(~F.col("safe")).select(*COHORT)
    full = _counts(qualified.join(unsure, COHORT, "left_semi"), F.lit(2.0), cfg).select(*COHORT, F.col("hits").alias("exact"))
    count = F.when(F.col("safe"), F.round("estimate")).otherwise(F.coalesce("exact", F.lit(0)))
    return first.join(full, COHORT, "left").select(
        *COHORT, F.col("cohort_eligible").cast("bigint").alias("eligible"), count.cast("bigint").alias("estimated_pairs")
    )
