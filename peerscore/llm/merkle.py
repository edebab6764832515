"""A manifest of a dataset as a tree of hashes, with a proof for every row.

The rows of a source, in order, are the leaves of its tree; the roots of the sources
are the leaves of the tree of the dataset. Every three consecutive nodes (the last run
may be shorter) become the hash of their joined hexadecimal digests, until one is left.

Trees are reduced in superblocks of 2,187 nodes, whose roots are the nodes of the next
round, so a tree of any size takes a few rounds. On the way back, nodes are cogrouped
with the nodes outside their superblock that their proofs need. The function of the
cogroup rebuilds the small tree, joins inner and outer siblings to proofs, and folds
the leaves to be checked up to the root. No group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

ARITY = 3
LEVELS = 7
SUPERBLOCK = ARITY**LEVELS

_OUTER = "tree string, at long, root string, subroot string, before array<string>, after array<string>"


def row_hash(columns: Iterable[Column]) -> Column:
    """Hash of a row: each value as text after its number of bytes and a colon, or ``-`` if null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def number_rows(table: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, each row's place in its ``tree``, and ``n``, the rows of that tree.

    Spark sorts over ranges, so that a tree may span many tasks. A row's place is then
    its place in its partition, less that of the tree's first row there, plus the tree's
    rows in earlier partitions.
    """
    ordered = table.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    up_to = Window.partitionBy("tree").orderBy("_part")
    parts = parts.select(
        "tree",
        "_part",
        (F.sum("_rows").over(up_to) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy("tree")).alias("n"),
    )
    return rows.join(parts, ["tree", "_part"]).select(*table.columns, (F.col("_id") + F.col("_shift")).alias("at"), "n")


def local_levels(nodes: list[str], n: int) -> list[list[str]]:
    """The levels of a superblock's tree, from its nodes up; ``n`` is the number of nodes in the whole tree."""
    levels = [nodes]
    while n > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
        n = -(-n // ARITY)
    return levels


def _block_root(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("at")
    top = local_levels(block["hash"].tolist(), int(block["n"].iloc[0]))[-1][0]
    first = block.iloc[:1]
    return pd.DataFrame({"tree": first["tree"], "at": first["at"] // SUPERBLOCK, "hash": top, "n": -(-first["n"] // SUPERBLOCK)})


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Nodes (tree, at, hash, n) of each round, from the given ones up to the one root of every tree."""
    rounds = [nodes]
    while rounds[-1].where("n > 1").limit(1).count():
        blocks = rounds[-1].select("tree", "at", "hash", "n").groupBy("tree", F.floor(F.col("at") / SUPERBLOCK))
        rounds.append(cut_lineage(blocks.applyInPandas(_block_root, "tree string, at long, hash string, n long")))
    return rounds


def _proofs(nodes: pd.DataFrame, outer: pd.DataFrame):
    """Each node of a superblock with its siblings before and after it, level by level up to the root."""
    nodes = nodes.sort_values("at")
    levels = local_levels(nodes["hash"].tolist(), int(nodes["n"].iloc[0]))
    above = outer.iloc[0]
    for i, row in enumerate(nodes.itertuples(index=False)):
        before, after = [], []
        for level in levels[:-1]:
            start = i - i % ARITY
            before.append("".join(level[start:i]))
            after.append("".join(level[i + 1 : start + ARITY]))
            i //= ARITY
        yield row, [*before, *above["before"]], [*after, *above["after"]]


def _pass_on(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    roots = outer["root"].iloc[0], outer["subroot"].iloc[0]
    rows = [(row.tree, row.at, *roots, before, after) for row, before, after in _proofs(nodes, outer)]
    return pd.DataFrame(rows, columns=["tree", "at", "root", "subroot", "before", "after"])


def fold(leaf: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(before, after):
        leaf = sha256((left + leaf + right).encode()).hexdigest()
    return leaf


def _finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    roots, rows = (outer["subroot"].iloc[0], outer["root"].iloc[0]), []
    for row, before, after in _proofs(nodes, outer):
        siblings = "".join(left + right for left, right in zip(before, after))
        rows.append((row.doc_id, row.hash, *roots, siblings, fold(row.offered, before, after)))
    return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])


def _with_outer(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    """Cogroup the nodes of each superblock with the outer nodes that their proofs need."""
    left = nodes.groupBy("tree", F.floor(F.col("at") / SUPERBLOCK).alias("block"))
    return left.cogroup(outer.groupBy("tree", F.col("at").alias("block"))).applyInPandas(function, schema)


def _descend(rounds: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Outer nodes for every superblock of the first round, from those of the roots."""
    for nodes in reversed(rounds[1:-1]):
        outer = cut_lineage(_with_outer(nodes, outer, _pass_on, _OUTER))
    return outer


def manifest(leaves: DataFrame) -> DataFrame:
    """Roots and proofs for rows with doc_id, source, leaf and offered.

    ``leaf`` is the hash that enters the trees (see :func:`row_hash`), and ``offered`` the
    one to be checked against them, for example of the row as it is stored elsewhere.
    Sources are ordered by bytes, null first, and rows by doc_id, null first; rows with
    equal doc_ids by leaf. Returns doc_id, leaf, subroot (of the source), root, proof (the
    digests of all siblings from the leaf up, joined), folded_root (what the offered leaf
    leads to) and verified. Other columns are left out. No rows give no rows.
    """
    # A source is known by its text after a letter, so that null and text sources stay apart.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    rows = number_rows(leaves.select("doc_id", tree.alias("tree"), F.col("leaf").alias("hash"), "offered"), ["doc_id", "hash"])
    # As text, ids pass through pandas unchanged.
    rows = cut_lineage(rows.withColumn("doc_id", F.col("doc_id").cast("string")))
    sources = climb(rows)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    subroots = cut_lineage(number_rows(subroots, ["name"]))
    dataset = climb(subroots)
    start, none = F.lit(0).cast("long").alias("at"), F.array().cast("array<string>")
    top = dataset[-1].select(
        "tree", start, F.col("hash").alias("root"), F.lit("").alias("subroot"), none.alias("before"), none.alias("after")
    )
    above = cut_lineage(_with_outer(subroots, _descend(dataset, top), _pass_on, _OUTER))
    of_source = above.drop("tree", "subroot").join(subroots.select("at", "name", "hash"), "at").select(
        F.col("name").alias("tree"), start, "root", F.col("hash").alias("subroot"), "before", "after"
    )
    proofs = _with_outer(
        rows, _descend(sources, of_source), _finish,
        "doc_id string, leaf string, subroot string, root string, proof string, folded_root string",
    )
    doc_id = F.col("doc_id").cast(leaves.schema["doc_id"].dataType).alias("doc_id")
    return proofs.select(
        doc_id, "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
