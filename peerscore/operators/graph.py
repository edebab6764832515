"""Clusters of people linked by chains of matches within a cohort.

Connected components by contraction: each round every person is merged into the first
person of its neighbourhood, in an order drawn anew each round, and matches within a merged
group are dropped. People who resemble each other mostly match all of each other, so few
matches outlive the first round and the later ones are small. Each round is checkpointed to
the shared folder, so the plan stays small and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT
from peerscore.session import cut_lineage


def _merge(links: DataFrame, round_number: int) -> DataFrame:
    """For every linked ``node`` the first of itself and its neighbours, as ``into``."""

    def place(node: str) -> Column:
        return F.struct(F.xxhash64(node, F.lit(round_number)).alias("draw"), F.col(node).alias("node"))

    ends = links.select(*COHORT, "a", "b").union(links.select(*COHORT, "b", "a"))
    first = ends.groupBy(*COHORT, F.col("a").alias("node")).agg(F.min(place("b")).alias("_first"))
    return first.select(*COHORT, "node", F.least("_first", place("node"))["node"].alias("into"))


def match_components(results: DataFrame) -> DataFrame:
    """One row per matched person: the smallest id of its component and the component size.

    ``results`` hold every match in both directions.
    """
    links = cut_lineage(
        results.where(F.col("user_id") < F.col("other_user_id")).select(
            *COHORT, F.col("user_id").alias("a"), F.col("other_user_id").alias("b")
        )
    )
    rounds = []
    while not rounds or not links.isEmpty():
        merged = cut_lineage(_merge(links, len(rounds)))
        rounds.append(merged)
        for end in ("a", "b"):
            links = links.join(merged.withColumnRenamed("node", end), [*COHORT, end]).drop(end).withColumnRenamed("into", end)
        links = cut_lineage(
            links.where("a != b").select(*COHORT, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
    labels = rounds[0].withColumnRenamed("into", "label")
    for merged in rounds[1:]:
        labels = labels.join(merged.withColumnRenamed("node", "label"), [*COHORT, "label"], "left").select(
            *COHORT, "node", F.coalesce("into", "label").alias("label")
        )
    groups = labels.groupBy(*COHORT, "label").agg(
        F.min("node").alias("component_id"), F.count(F.lit(1)).alias("component_size")
    )
    return labels.join(groups, [*COHORT, "label"]).select(
        *COHORT, F.col("node").alias("user_id"), "component_id", "component_size"
    )


def component_size_distribution(components: DataFrame) -> DataFrame:
    """Number of components of each size per cohort."""
    per = components.groupBy(*COHORT, "component_id").agg(F.first("component_size").alias("component_size"))
    return per.groupBy(*COHORT, "component_size").agg(F.count(F.lit(1)).alias("components"))
