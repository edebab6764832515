"""Typical score profiles per test (k-means), and each attempt's nearest profile.

All tests are clustered at once as DataFrame jobs:

* seeds: per test, the ``k`` eligible attempts with the smallest hash of their
  key (a ranked filter, which Spark limits per partition before shuffling);
* assignment: each attempt meets its test's profiles as one small array row
  and picks the nearest row-locally;
* update: per (test, profile, position) means, combined on the map side, then
  reassembled into vectors; this repeats as long as the distances, added up, fall.

Vectors align by position; a position an attempt lacks counts as 0, as in the
pair scoring. Non-finite scores are left out of the means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from peerscore.session import cut_lineage


def _distance(a, b):
    """Distance of an attempt from a centre; a null score of the attempt adds nothing."""
    n = F.greatest(F.size(a), F.size(b))

    def gap(i):
        unknown = (i < F.size(a)) & F.get(a, i).isNull()
        apart = F.coalesce(F.get(a, i), F.lit(0.0)) - F.coalesce(F.get(b, i), F.lit(0.0))
        return F.when(unknown, F.lit(0.0)).otherwise(apart * apart)

    return F.sqrt(
        F.aggregate(
            F.sequence(F.lit(0), n - 1),
            F.lit(0.0),
            lambda s, i: s + gap(i),
        )
    )


def _clean(scores):
    return F.transform(scores, lambda x: F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x))


def _assign(points: DataFrame, profiles: DataFrame) -> DataFrame:
    per_test = profiles.groupBy("test_id").agg(
        F.collect_list(F.struct("profile_id", F.col("centre"))).alias("_profiles")
    )
    scored = points.join(per_test, "test_id").select(
        "*",
        F.array_min(
            F.transform("_profiles", lambda p: F.struct(_distance(F.col("vec"), p["centre"]).alias("d"), p["profile_id"].alias("p")))
        ).alias("_best"),
    )
    return scored.select(
        "source_key", "tenant_id", "test_id", "vec", F.col("_best.p").alias("profile_id"), F.col("_best.d").alias("distance")
    )


def _update(assigned: DataFrame) -> DataFrame:
    cells = assigned.select("test_id", "profile_id", F.posexplode("vec").alias("pos", "v"))
    means = cells.groupBy("test_id", "profile_id", "pos").agg(F.avg("v").alias("m"))
    return means.groupBy("test_id", "profile_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "m"))), lambda s: s["m"]).alias("centre")
    )


def _measured(assigned: DataFrame) -> tuple[DataFrame, float]:
    """The assignment, computed once, and the sum of its squared distances."""
    watch = Observation("round")
    squares = F.sum(F.col("distance") * F.col("distance")).alias("squares")
    done = cut_lineage(assigned.observe(watch, squares))
    return done, watch.get["squares"] or 0.0


def score_profile_clusters(qualified: DataFrame, k: int = 4) -> DataFrame:
    """Nearest of ``k`` learned profiles for every eligible attempt, per test.

    Output: source_key, tenant_id, test_id, profile_id (0-based, by seed
    order), distance to the profile, and the profile's size.
    """
    points = cut_lineage(qualified.select("source_key", "tenant_id", "test_id", _clean(F.col("scores")).alias("vec")))
    order = Window.partitionBy("test_id").orderBy(F.xxhash64("source_key"), "source_key")
    seeds = (
        points.select("test_id", F.col("vec").alias("centre"), F.row_number().over(order).alias("r"))
        .where(F.col("r") <= k)
        .select("test_id", (F.col("r") - 1).alias("profile_id"), "centre")
    )
    final, total = _measured(_assign(points, cut_lineage(seeds)))
    while True:
        moved, less = _measured(_assign(points, cut_lineage(_update(final))))
        # In exact numbers no round adds distance; here sums differ in their last digits.
        if not less < total * (1 - 1e-9):
            break
        final, total = moved, less
    sizes = final.groupBy("test_id", "profile_id").agg(F.count(F.lit(1)).alias("profile_size"))
    return final.join(sizes, ["test_id", "profile_id"]).select(
        "source_key", "tenant_id", "test_id", "profile_id", "distance", "profile_size"
    )
