"""How well thresholds tell people apart: match rates among retakes against those among people.

A person's own retakes should match, two different people mostly not. The number of
pairs of each kind is counted from group sizes, never by listing pairs: all pairs of a
cohort, less those of one person, less those of equal vectors (loaded more than once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import cohorts, pairs
from peerscore.plans import sweep

PERSON = [*COHORT, "user_id", "cohort_min_dims"]


def _pairs_within(size: str) -> Column:
    return F.expr(f"{size} * ({size} - 1) div 2")


def pair_totals(vectors: DataFrame, levels: sweep.Levels) -> DataFrame:
    """Pairs of one person and of different people that each dimension level leaves.

    ``vectors`` has one row for each distinct vector of a person, with its copies as ``n``.
    """
    people = vectors.groupBy(*PERSON).agg(F.sum("n").alias("n"), F.sum(_pairs_within("n")).alias("reloads"))
    per_cohort = people.groupBy(*COHORT, "cohort_min_dims").agg(
        F.sum("n").alias("n"), F.sum(_pairs_within("n")).alias("own"), F.sum("reloads").alias("reloads")
    )
    return (
        per_cohort.select("*", F.explode(sweep.dims_passed(levels)).alias("_dims"))
        .groupBy("_dims")
        .agg(F.sum(F.expr("own - reloads")).alias("retake_pairs"), F.sum(_pairs_within("n") - F.col("own")).alias("other_pairs"))
    )


def retakes(qualified: DataFrame, vectors: DataFrame) -> DataFrame:
    """Pairs of one person's different vectors, each with the number of attempt pairs that it stands for.

    Vectors of equal length compare alike in both directions, so copies need not be told
    apart. For others the attempt with the smaller key is the left one, as in the job, so
    the few people who have such vectors are compared attempt by attempt.
    """
    left = vectors.select(*PERSON, F.col("scores").alias("left_scores"), F.col("n").alias("l"))
    right = vectors.select(*PERSON, F.col("scores").alias("right_scores"), F.col("n").alias("r"))
    same_length = left.join(right, PERSON).where(
        "size(left_scores) = size(right_scores) and left_scores < right_scores"
    )
    uneven = vectors.groupBy(*PERSON).agg(F.min(F.size("scores")).alias("a"), F.max(F.size("scores")).alias("b")).where("a < b")
    attempts = qualified.join(uneven.select(*PERSON), PERSON, "left_semi")
    first = attempts.select(*PERSON, F.col("scores").alias("left_scores"), F.col("source_key").alias("l"))
    second = attempts.select(*PERSON, F.col("scores").alias("right_scores"), F.col("source_key").alias("r"))
    other_length = first.join(second, PERSON).where("size(left_scores) != size(right_scores) and l < r")
    columns = ["cohort_min_dims", "left_scores", "right_scores"]
    compared = same_length.select(*columns, F.expr("l * r AS n")).unionByName(
        other_length.select(*columns, F.lit(1).cast("long").alias("n"))
    )
    gaps = pairs.gap_diffs(F.col("left_scores"), F.col("right_scores"))
    widest = F.array_max(F.transform(gaps, lambda x: F.abs(x))).alias("widest")
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)).alias("distance")
    return compared.select("cohort_min_dims", "n", F.inline(F.array(F.struct(widest, distance))))


def threshold_calibration(attempts: DataFrame, grid: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """For every setting: pairs and matches among retakes and among different people, with their rates."""
    levels = sweep.Levels.of(grid)
    qualified = cohorts.qualify(attempts, levels.loosest(cfg))
    vectors = qualified.groupBy(*PERSON, "scores").agg(F.count(F.lit(1)).alias("n"))
    own = sweep.count_passing(retakes(qualified, vectors), levels, cfg=cfg).withColumnRenamed("pairs", "retake_matches")
    others = sweep.count_passing(sweep.pairs_of_people(attempts, levels, cfg), levels, cfg=cfg)
    rows = (
        levels.place(grid)
        .join(pair_totals(vectors, levels), "_dims", "left")
        .join(own, sweep.LEVELS, "left")
        .join(others.withColumnRenamed("pairs", "other_matches"), sweep.LEVELS, "left")
    )
    counts = ["retake_pairs", "retake_matches", "other_pairs", "other_matches"]
    filled = rows.select("setting_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return filled.select(
        "*",
        F.expr("try_divide(retake_matches, retake_pairs)").alias("retake_rate"),
        F.expr("try_divide(other_matches, other_pairs)").alias("other_rate"),
    )
