"""Dealing rows to shards on a consistent-hash ring with bounded loads, in built-in functions only.

Every shard stands at many points of the ring (its virtual nodes), and a row belongs to
the first virtual node at or after its own point. No shard holds more rows than its
capacity, which is the mean times ``1 + slack``: it takes the rows that belong to it as
long as it has room, and the others continue clockwise to the next virtual node whose
shard has room left. When a shard is added, only the rows that it takes and a part of
the overflow move.

What overflows where depends only on the number of rows at each virtual node. So the
ring is settled on one row per virtual node, whatever the size of the table, and every
row then finds its shard and its slot there by its rank at its virtual node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

VIRTUAL_NODES = 100
#: Points of the ring. It stays the same when shards are added.
POINTS = 1 << 16
RANK_GROUP = 50_000


def _point(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 48).cast("int")


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """The virtual node (its point) and the shard to which each point of the ring belongs."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("copy"))
        .groupBy(_point(F.col("shard"), F.col("copy")).alias("point"))
        .agg(F.min_by("shard", F.xxhash64("copy", "shard")).alias("shard"))
        .select("point", F.struct(F.col("point").alias("node"), "shard").alias("here"))
    )
    points = spark.range(POINTS).select(F.col("id").cast("int").alias("point")).join(nodes, "point", "left")
    # Read backwards, the node at or after a point is the last one seen; after the end comes the first.
    back = Window.orderBy(F.desc("point"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    around = back.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.last("here", True).over(seen), F.last("here", True).over(around))
    return points.select("point", following.alias("_at")).select("point", "_at.node", "_at.shard")


def _capacity(total: Column, shards: int, slack: float) -> Column:
    """Most rows of a shard. Without slack, capacities add up to the total and are at most one apart."""
    room = F.ceil(total * F.lit(1.0 + slack)) if slack else total
    return (F.floor(room / shards) + F.when(F.col("shard") < room % shards, 1).otherwise(0)).cast("long")


def settle_ring(counts: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Where the rows of each virtual node go: spans of ranks, with their shard and first slot.

    ``counts`` holds the ``node``, ``shard`` and ``rows`` of every virtual node. Returns
    node, first (rank), shard, slot; a span reaches to the next one of its node. All
    windows run over these few rows, never over the table.
    """
    all_nodes = Window.orderBy("node").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_shard = Window.partitionBy("shard").orderBy("node")
    whole_shard = of_shard.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.sum("rows").over(of_shard) - F.col("rows")

    def share(nodes: Column) -> Column:
        return F.floor(F.col("free") * nodes / F.col("nodes"))

    home = (
        counts.withColumn("capacity", _capacity(F.sum("rows").over(all_nodes), shards, slack))
        .withColumn("before", before)
        .withColumn("kept", F.greatest(F.lit(0), F.least("rows", F.col("capacity") - F.col("before"))))
        .withColumn("taken", F.sum("kept").over(whole_shard))
        # The room that a shard has left is dealt evenly to its virtual nodes.
        .withColumn("free", F.col("capacity") - F.col("taken"))
        .withColumn("nth", F.row_number().over(of_shard) - 1)
        .withColumn("nodes", F.count(F.lit(1)).over(whole_shard))
        .withColumn("room", share(F.col("nth") + 1) - share(F.col("nth")))
        .withColumn("over", F.col("rows") - F.col("kept"))
    )
    # The overflow passes the nodes as a queue. It is empty after the node where overflow
    # less room, added up, is lowest; counting from there, one turn settles everything.
    level = home.withColumn("level", F.sum(F.col("over") - F.col("room")).over(Window.orderBy("node")))
    start = F.min_by("node", F.struct("level", "node")).over(all_nodes)
    turned = level.withColumn("turn", F.struct((F.col("node") <= start).alias("late"), F.col("node").alias("node")))
    along = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    queue = (
        turned.withColumn("sum", F.sum(F.col("over") - F.col("room")).over(along))
        .withColumn("waiting", F.col("sum") - F.least(F.lit(0), F.min("sum").over(along)))
        .withColumn("entered", F.sum("over").over(along))
        .withColumn("left", F.col("entered") - F.col("waiting"))
        .withColumn("placed", F.col("left") - F.lag("left", 1, 0).over(Window.orderBy("turn")))
        .withColumn("slot", F.col("taken") + F.sum("placed").over(of_shard) - F.col("placed"))
    )
    # The nth row to enter the queue is the nth to leave it. Both orders are cut at every
    # place where the node of origin or the new node changes.
    origin = F.struct("node", F.col("kept").alias("first"), (F.col("entered") - F.col("over")).alias("at"))
    target = F.struct("shard", "slot", (F.col("left") - F.col("placed")).alias("at"))
    none = F.lit(None)
    cuts = (
        queue.where("over > 0")
        .select(origin["at"].alias("at"), origin.alias("origin"), none.alias("target"))
        .unionByName(queue.where("placed > 0").select(target["at"].alias("at"), none.alias("origin"), target.alias("target")))
        .groupBy("at")
        .agg(F.max("origin").alias("origin"), F.max("target").alias("target"))
    )
    reached = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    moved = cuts.select("at", *[F.last(c, True).over(reached).alias(c) for c in ("origin", "target")]).select(
        "origin.node",
        (F.col("origin.first") + F.col("at") - F.col("origin.at")).alias("first"),
        "target.shard",
        (F.col("target.slot") + F.col("at") - F.col("target.at")).alias("slot"),
    )
    stay = home.where("kept > 0").select("node", F.lit(0).cast("long").alias("first"), "shard", F.col("before").alias("slot"))
    return stay.unionByName(moved)


def assign_shards(
    table: DataFrame, keys: list[str], shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard) to every row.

    A row's point on the ring depends on the columns ``keys``. Null keys are ordinary
    values, and rows with equal keys share a point, but are dealt one by one if they
    overflow. With a ``slack`` of 0 the shards' numbers of rows are at most one apart;
    more slack lets fewer rows move when shards are added. Reruns agree, but for rows
    that are equal in all columns. An input column named ``shard`` or ``slot`` is
    replaced. The table is read several times; give it materialised, without long texts.
    """
    table = table.drop("shard", "slot")
    names = table.columns
    rows = table.select(F.struct(*names).alias("row"), _point(*[F.col(k) for k in keys]).alias("point"))
    places = cut_lineage(ring(table.sparkSession, shards, virtual_nodes))
    # One row for each of the ring's 65,536 points.
    met = rows.join(F.broadcast(places.drop("shard")), "point")
    nodes = places.select("node", "shard").distinct()
    found = met.groupBy("node").agg(F.count(F.lit(1)).alias("rows"))
    counts = cut_lineage(nodes.join(found, "node", "left").fillna(0, "rows"))
    # Ranks are counted in groups of bounded size, also where many rows share one point.
    groups = counts.select("node", F.floor(F.col("rows") / RANK_GROUP + 1).alias("groups"))
    dealt = met.join(F.broadcast(groups), "node").select(
        "node", F.pmod(F.xxhash64("row"), F.col("groups")).alias("group"), "row"
    )
    sizes = dealt.groupBy("node", "group").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("node").orderBy("group")) - F.col("rows")
    spans = settle_ring(counts, shards, slack).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("spans")
    )
    offsets = sizes.select("node", "group", before.alias("before")).join(spans, "node")
    own = F.row_number().over(Window.partitionBy("node", "group").orderBy(F.xxhash64("row")))
    ranked = dealt.withColumn("own", own - 1).join(offsets, ["node", "group"])
    rank = F.col("own") + F.col("before")
    span = F.element_at(F.filter("spans", lambda s: s["first"] <= rank), -1)
    return ranked.select("row", rank.alias("rank"), span.alias("span")).select(
        "row.*",
        F.col("span.shard").alias("shard"),
        (F.col("span.slot") + F.col("rank") - F.col("span.first")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as one folder for each shard, in order of their slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
