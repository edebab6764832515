"""Mixing sources to target weights by pivotal dependent rounding, in built-in functions only.

A source's target divided by its size is the number of copies that each of its
documents should get, usually a fraction. Whole copies are certain. The fractions
are settled in pairs: words are moved at random from one document's share to the
other's until one share is 0 or 1, and the other document goes on to the next pair.
The words expected from a source thus never change, and in the end at most one
document of it is rounded by chance alone.

Pairing runs as a reduction tree. Documents are hashed into small groups, each
group settles all of its documents but one, and the remaining ones meet in groups
of the next level. No group grows with the data, however large a source is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .small import broadcast_if_small

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
GROUP = 64
_ITEM = "struct<row:bigint,nth:int,size:double,share:double>"
_CHOICE = "array<struct<row:bigint,nth:int,extra:int>>"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Size and target of each source of a table with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn. By weight they
    share ``share`` times all sizes, but none gets more than twice its own; what is
    above goes to the others by weight. With the sources ordered by size per weight,
    the capped ones come first, and what is left divides evenly among the rest.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = (F.col("source_size") * MOST_COPIES).cast("double")
    every = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(0, Window.unboundedFollowing)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("_cap", cap)
        .withColumn("_level", left / F.sum("_weight").over(after))
        .withColumn("_free", F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level")))
        .withColumn("_free", F.first("_free", ignorenulls=True).over(whole))
        .select("source", "source_size", F.least("_cap", F.coalesce("_free", "_level") * F.col("_weight")).alias("target"))
    )


def _uniform(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on the keys only."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _settle(state: Column, item: Column) -> Column:
    """Move words between the open document and the next one until one of them is settled."""
    p, q, ratio = state["open"]["share"], item["share"], state["open"]["size"] / item["size"]
    up, down = F.least(1 - p, q / ratio), F.least(p, (1 - q) / ratio)
    raised = _uniform(state["open"]["row"], state["open"]["nth"], item["row"], item["nth"]) * (up + down) < down
    # Which of the two is settled, and at what, follows from the bound that was met.
    full, empty = 1 - p <= q / ratio, p <= (1 - q) / ratio
    first_settled = F.when(raised, full).otherwise(empty)
    other = F.when(raised, q - up * ratio).otherwise(q + down * ratio)
    own = F.when(raised, p + up).otherwise(p - down)
    settled = F.when(first_settled, state["open"]).otherwise(item)
    extra = F.when(first_settled == raised, 1).otherwise(0)
    still = F.when(first_settled, item).otherwise(state["open"])
    carried = F.struct(
        still["row"].alias("row"),
        still["nth"].alias("nth"),
        still["size"].alias("size"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.when(first_settled, other).otherwise(own))).alias("share"),
    )
    choice = F.struct(settled["row"].alias("row"), settled["nth"].alias("nth"), extra.alias("extra"))
    return F.struct(carried.alias("open"), F.array_append(state["settled"], choice).alias("settled"))


def _round_shares(items: DataFrame) -> DataFrame:
    """0 or 1 extra copies for each (row, nth) of items with source, size above 0 and a share between 0 and 1."""
    groups = items.count() // GROUP + 1
    member = F.struct("row", "nth", "size", "share").cast(_ITEM)
    level = items.select("source", F.pmod(F.xxhash64("row", "nth"), F.lit(groups)).alias("group"), member.alias("item"))
    settled = []
    while True:
        found = level.groupBy("source", "group").agg(F.array_sort(F.collect_list("item")).alias("items"))
        start = F.struct(F.col("items")[0].alias("open"), F.array().cast(_CHOICE).alias("settled"))
        rest = F.slice("items", 2, F.size("items"))
        done = cut_lineage(found.select("source", "group", F.aggregate(rest, start, _settle).alias("state")))
        settled.append(done.select(F.inline("state.settled")))
        if groups == 1:
            break
        groups = (groups - 1) // GROUP + 1
        level = done.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("state.open").alias("item"))
    last = F.col("state.open")
    by_chance = (_uniform(last["row"], last["nth"], F.lit(1)) < last["share"]).cast("int")
    settled.append(done.select(last["row"].alias("row"), last["nth"].alias("nth"), by_chance.alias("extra")))
    return reduce(DataFrame.union, settled)


def mix(table: DataFrame, keys: list[str], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``source`` and ``size``.

    ``keys`` name columns that tell rows apart; choices depend on their values only,
    so reruns agree. Rows equal in all keys are numbered and settled one by one. A
    document gets at most two copies. Rows of size 0 add nothing to any target and
    get the whole copies only. The table is read twice.
    """
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    numbered = table.withColumn("_row", F.xxhash64(*keys)).withColumn("_nth", nth)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = source_targets(table, weights, share).withColumnsRenamed({"source": "_source"})
    of_source = broadcast_if_small(targets.withColumn("_rate", rate))
    rated = numbered.join(of_source, F.col("source").eqNullSafe(F.col("_source")))
    part = F.col("_rate") - F.floor("_rate")
    items = rated.where((F.col("size") > 0) & (part > 0)).select(
        "source", F.col("_row").alias("row"), F.col("_nth").alias("nth"), F.col("size").cast("double"), part.alias("share")
    )
    extra = _round_shares(cut_lineage(items)).withColumnsRenamed({"row": "_row", "nth": "_nth"})
    copies = (F.floor("_rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return rated.join(extra, ["_row", "_nth"], "left").select(
        *table.columns, "source_size", "target", copies.alias("copies")
    )
