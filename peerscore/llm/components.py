"""Connected components of a graph given as a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node.

    The large star moves the larger neighbours, the small star the smaller ones and
    the node itself. A minimum is a partial aggregation and the join back can be
    split by Spark, so a node with very many neighbours doesn't burden one task.
    """
    both = links if smaller_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node of ``links``, a table of two long columns.

    Returns (node, component). The number of rounds grows with the logarithm of the
    longest chain. Links of a node with itself are ignored.
    """
    a, b = links.columns
    links = cut_lineage(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    )
    before = None
    while True:
        links = cut_lineage(_stars(_stars(links, smaller_only=False), smaller_only=True))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
