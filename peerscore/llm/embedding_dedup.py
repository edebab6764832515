"""Near-duplicate vectors by cosine, found within cells of a spherical k-means clustering.

Every vector has a home cell, that of its nearest centre, and visits each other cell
in which a vector close enough to be linked could live. The test is exact: the two
centres' middle plane must be within the linking angle. All links of a vector can
therefore be counted in its home cell. Cells are cut into tiles of bounded size, and
each tile is one matrix product that returns counts and one link per vector, so that
a large group of copies makes few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import components

MIN_COSINE = 0.98
CENTRES = 64
SAMPLE = 20_000
ROUNDS = 10
TILE = 2_000


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    # The largest component is taken out first, as squares of very large or small ones leave the number range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, centres: int = CENTRES, sample: int = SAMPLE) -> np.ndarray:
    """Spherical k-means centres of the most common dimension, fitted on at most ``sample`` vectors.

    The sample is picked by hash, so reruns agree. Centres only decide where vectors
    are compared; every vector is compared whatever the sample was.
    """
    common = vectors.groupBy("dims").count().orderBy(F.desc("count"), "dims").limit(1).collect()
    if not common:
        return np.zeros((0, 0))
    of_dims = vectors.where(F.col("dims") == common[0]["dims"])
    x = _units(of_dims.orderBy(F.hash("node"), "node").limit(sample).select("vector").toArrow()["vector"].combine_chunks())
    found = x[: min(centres, len(x))]
    for _ in range(ROUNDS):
        nearest = np.argmax(x @ found.T, axis=1)
        sums = np.stack([np.bincount(nearest, x[:, k], len(found)) for k in range(x.shape[1])], axis=1)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), found)
    return np.unique(found, axis=0)


def cells_to_visit(x: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and a matrix of all cells where it is to be compared."""
    near = x @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2)
    margin = near[np.arange(len(x)), home][:, None] - near
    # The sine of the angle to the middle plane of the two centres, with room for rounding.
    return home, margin <= (np.sqrt(1 - min_cosine**2) + 1e-9) * apart


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that links (a, b) reach from each of ``n`` rows."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(min_cosine: float):
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        is_home = tile["is_home"].to_numpy()
        node, weight = tile["node"].to_numpy(), tile["weight"].to_numpy()
        x = _units(tile["vector"].combine_chunks())
        homes, members = np.flatnonzero(is_home), np.flatnonzero(~is_home)
        linked = x[homes] @ x[members].T >= min_cosine
        a, b = np.nonzero(linked)
        # One vector may be here twice, as a home row and as a member: rows are joined by node.
        _, index = np.unique(node, return_inverse=True)
        root = _roots(index.max() + 1, index[homes[a]], index[members[b]])
        name = np.unique(node)
        return pa.table(
            {"node": node[homes], "n": linked @ weight[members], "root": name[root[index[homes]]]}
        )

    return run


def near_duplicates(table: DataFrame, min_cosine: float = MIN_COSINE, centres: int = CENTRES) -> DataFrame:
    """Count the links of every vector and name its component.

    Needs ``vec_id``, ``embedding`` and ``label``. Two vectors are linked if their
    labels are equal and not null, their dimensions are equal, and their cosine
    reaches ``min_cosine``. Vectors that are null, empty, zero or hold null or
    non-finite components have no links. Returns (vec_id, n_links, component_id,
    kept), one row per input row; the component is the smallest vec_id that links
    reach, and only the vector of that id is kept. Equal vectors are compared once.
    """
    wide = F.transform("embedding", lambda v: v.cast("double"))
    odd = F.exists(wide, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("label").isNotNull() & ~odd & F.exists(wide, lambda v: v != 0)
    rows = table.select("vec_id", "label", F.when(usable, wide).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    distinct = cut_lineage(
        rows.where("vector is not null")
        .groupBy("node")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("weight"))
        .withColumn("dims", F.size("vector"))
    )
    shared = table.sparkSession.sparkContext.broadcast(fit_centres(distinct, centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for size in np.unique(dims):
                part = batch.take(pa.array(np.flatnonzero(dims == size)))
                if shared.value.shape[1] == size:
                    home, visits = cells_to_visit(_units(part.column(2)), shared.value, min_cosine)
                else:
                    home, visits = np.zeros(len(part), np.int64), np.ones((len(part), 1), bool)
                row, cell = np.nonzero(visits)
                yield pa.record_batch(
                    [part.column(0).take(pa.array(row)), pa.array(cell), pa.array(cell == home[row])], ["node", "cell", "at_home"]
                )

    cells = cut_lineage(distinct.select("node", "dims", "vector").mapInArrow(assign, "node long, cell long, at_home boolean"))
    placed = cells.join(distinct, "node")
    sizes = cells.join(distinct.select("node", "label", "dims"), "node").groupBy("label", "dims", "cell").count()
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    placed = placed.join(sizes.select("label", "dims", "cell", tiles.alias("tiles")), ["label", "dims", "cell"])
    placed = placed.withColumn("own", own)
    at_home = placed.where("at_home").withColumn("other", F.explode(every)).withColumn("is_home", F.lit(True))
    members = placed.withColumn("other", F.col("own")).withColumn("own", F.explode(every)).withColumn("is_home", F.lit(False))
    columns = ["label", "dims", "cell", "own", "other", "is_home", "node", "weight", "vector"]
    compared = cut_lineage(
        at_home.select(*columns)
        .union(members.select(*columns))
        .groupBy("label", "dims", "cell", "own", "other")
        .applyInArrow(_compare(min_cosine), "node long, n long, root long")
    )
    links = compared.groupBy("node").agg((F.sum("n") - 1).alias("n_links"))
    groups = components(compared.select("node", "root"))
    grouped = rows.select("vec_id", "node").join(links, "node", "left").join(groups, "node", "left")
    grouped = cut_lineage(grouped.withColumn("_group", F.coalesce("component", "node")))
    least = grouped.where("_group is not null").groupBy("_group").agg(F.min("vec_id").alias("_least"))
    component = F.when(F.col("_group").isNull(), F.col("vec_id")).otherwise(F.col("_least"))
    return grouped.join(least, "_group", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
