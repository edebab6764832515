"""What other thresholds would do: match counts for many (gap, similarity, dimensions) settings.

Pairs are scored once, at the loosest setting of the grid. Each pair then gets three
small level numbers (the first gap level, and how many similarity and dimension levels
it passes), and pairs are counted per combination of levels. Every combination is then
spread over the levels that it passes, so that each setting finds its count by equality.
The work after counting grows with the combinations of the grid's values, not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import closeness, cohorts, pairs

LEVELS = ["_gap", "_similarity", "_dims"]


@dataclass(frozen=True)
class Levels:
    """The distinct values of each setting of a grid, ascending."""

    gaps: list[float]
    similarities: list[float]
    dims: list[int]

    @classmethod
    def of(cls, grid: DataFrame) -> Levels:
        """Read them from a grid with max_gap, min_similarity and min_dims."""
        kinds = {"max_gap": "double", "min_similarity": "double", "min_dims": "int"}
        return cls(*grid.agg(*[F.sort_array(F.collect_set(F.col(c).cast(k))) for c, k in kinds.items()]).first())

    def loosest(self, cfg: SimilarityConfig) -> SimilarityConfig:
        """The job's settings under which every pair of interest matches."""
        return cfg.with_(max_gap=self.gaps[-1], min_similarity=self.similarities[0], min_dims=self.dims[0])

    def place(self, grid: DataFrame) -> DataFrame:
        """Add the level numbers of each setting to the grid."""

        def number(values: Sequence[float], name: str) -> Column:
            return (F.array_position(F.lit(values), F.col(name)) - 1).cast("int")

        return grid.select(
            "*",
            number(self.gaps, "max_gap").alias("_gap"),
            number(self.similarities, "min_similarity").alias("_similarity"),
            number(self.dims, "min_dims").alias("_dims"),
        )


def _below(values: Sequence[float], value: Column) -> Column:
    """How many of the ascending values are below a value."""
    return F.size(F.filter(F.lit(values), lambda x: x < value))


def dims_passed(levels: Levels) -> Column:
    """The dimension levels that a cohort passes by its shortest attempt (``cohort_min_dims``)."""
    every = F.sequence(F.lit(0), F.lit(len(levels.dims) - 1))
    return F.filter(every, lambda i: F.get(F.lit(levels.dims), i) <= F.col("cohort_min_dims"))


def count_passing(
    scored: DataFrame, levels: Levels, keys: Sequence[str] = (), cfg: SimilarityConfig = DEFAULT
) -> DataFrame:
    """Pairs that pass each combination of levels.

    ``scored`` holds the widest gap, the distance, cohort_min_dims and ``n``, the number of
    pairs that a row stands for. Returns ``keys``, the levels and ``pairs``.
    """
    measured = scored.select(
        *keys,
        "cohort_min_dims",
        "n",
        F.col("widest").alias("_widest"),
        pairs.similarity_of(F.col("distance"), cfg.decay).alias("_score"),
    )
    close = (F.col("_widest") <= levels.gaps[-1]) & (F.col("_score") > levels.similarities[0]) & ~F.isnan("_score")
    gap = _below(levels.gaps, F.col("_widest")).alias("_gap")
    similarity = _below(levels.similarities, F.col("_score")).alias("_similarity")
    counted = measured.where(close).groupBy(*keys, "cohort_min_dims", gap, similarity).agg(F.sum("n").alias("n"))
    return (
        counted.select(*keys, "_gap", "_similarity", "n", F.explode(dims_passed(levels)).alias("_dims"))
        .select(*keys, "_gap", "n", "_dims", F.explode(F.sequence(F.lit(0), F.col("_similarity") - 1)).alias("_similarity"))
        .select(*keys, "n", "_dims", "_similarity", F.explode(F.sequence("_gap", F.lit(len(levels.gaps) - 1))).alias("_gap"))
        .groupBy(*keys, *LEVELS)
        .agg(F.sum("n").cast("bigint").alias("pairs"))
    )


def pairs_of_people(attempts: DataFrame, levels: Levels, cfg: SimilarityConfig) -> DataFrame:
    """Pairs of different people within the loosest gap, ready to be counted."""
    loose = levels.loosest(cfg)
    found = closeness.close_pairs(cohorts.qualify(attempts, loose), loose, carry=("cohort_min_dims",))
    return found.withColumnRenamed("left_cohort_min_dims", "cohort_min_dims").withColumn("n", F.lit(1))


def threshold_sweep(attempts: DataFrame, grid: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Matching attempt pairs for every setting (counted once, before mirroring and retake choice)."""
    levels = Levels.of(grid)
    passing = count_passing(pairs_of_people(attempts, levels, cfg), levels, cfg=cfg)
    return levels.place(grid).join(passing, LEVELS, "left").select(
        "setting_id", "max_gap", "min_similarity", "min_dims", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")
    )


def threshold_sweep_by_cohort(attempts: DataFrame, grid: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """The sweep per cohort; only (setting, cohort) rows with at least one pair."""
    levels = Levels.of(grid)
    passing = count_passing(pairs_of_people(attempts, levels, cfg), levels, COHORT, cfg)
    return passing.join(levels.place(grid), LEVELS).select("setting_id", *COHORT, "pairs")
