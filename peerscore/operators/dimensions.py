"""Matches seen by dimension: what a score's column says about a pair of attempts.

The similarity job compares scores by position, so a missing or an extra cell shifts
all later scores onto other dimensions. Attempts parsed with names carry ``dims``, the
dimension of each score, which shows where that happened and which pairs it cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import closeness, pairs


def _score_of(side: str, dimension: Column) -> Column:
    """An attempt's score on a dimension that it has."""
    return F.element_at(f"{side}_scores", F.array_position(f"{side}_dims", dimension).cast("int"))


def _shared() -> Column:
    return F.array_intersect("left_dims", "right_dims")


def explain_matches(qualified: DataFrame, names: Sequence[str], cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Every match with its widest gap, and how many positions compared two dimensions.

    ``qualified`` needs ``dims``, and ``names`` are the dimensions that these number.
    ``widest_gap`` and ``widest_dimension`` follow the positions, as the match did;
    ``named_gap`` is the widest gap between scores of one dimension (null without any).
    """
    matches = pairs.keep_similar(closeness.scored_pairs(qualified, cfg, ("scores", "dims")), cfg.min_similarity)
    gaps = pairs.gap_diffs(F.col("left_scores"), F.col("right_scores"))
    widest = F.array_max(F.transform(gaps, lambda x, i: F.struct(F.abs(x).alias("gap"), (-i).alias("back"))))
    other = F.transform("left_dims", lambda d, i: ~F.get("right_dims", i).eqNullSafe(d))
    named = F.transform(_shared(), lambda d: F.abs(_score_of("left", d) - _score_of("right", d)))
    return matches.withColumn("_widest", widest).select(
        *COHORT,
        "left_key",
        "right_key",
        "similarity",
        F.col("_widest.gap").alias("widest_gap"),
        F.get(F.array(*map(F.lit, names)), F.get("left_dims", -F.col("_widest.back"))).alias("widest_dimension"),
        F.size(F.filter(other, lambda x: x)).alias("misaligned"),
        F.array_max(F.filter(named, lambda x: ~F.isnan(x))).alias("named_gap"),
    )


def missed_matches(qualified: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Pairs of people who match by dimension, but not by position.

    They share at least ``min_dims`` dimensions and pass the job's gap and similarity
    rules on those. Attempts with the same dimensions compare alike in both ways, so only
    pairs with different ones are looked at.
    """
    found = closeness.close_by_dimension(qualified, cfg, ("source_key", "user_id", "scores", "n_dims"))
    squares = pairs.gap_sum_squares(F.col("left_scores"), F.col("right_scores"), cfg.max_gap)
    by_place = pairs.similarity_of(F.sqrt(squares), cfg.decay)
    least = F.lit(cfg.min_similarity)
    close = found.withColumn("similarity", pairs.similarity_of(F.col("distance"), cfg.decay)).where(
        F.col("similarity") > least
    )
    return close.where(~F.coalesce(by_place > least, F.lit(False))).select(
        *COHORT,
        *[F.col(f"{s}_{old}").alias(f"{s}_{new}") for old, new in closeness.PAIR_NAMES.items() for s in ("left", "right")],
        "shared",
        (F.col("left_n_dims") - F.col("shared")).alias("left_only"),
        (F.col("right_n_dims") - F.col("shared")).alias("right_only"),
        "similarity",
    )
