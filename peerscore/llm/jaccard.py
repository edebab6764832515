"""All links between documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

The join compares parity sketches. The hashes of a set's shingles fall into cells by
their leading bits, and the hashes in a cell are combined by exclusive or. A shingle
that only one of two sets has changes one cell, so sets that differ in ``d`` shingles
differ in at most ``d`` cells. Two linked sets of about ``n`` shingles differ in at
most ``n / 4``: if each offers its ``n / 4 + 1`` rarest cells, in an order that is the
same for all, they offer a common one. The number of cells depends on the size band,
a power of two, and a set near the next band offers its cells for both.

Cells are many, so most hold one shingle. Each such cell that a set offers before the
first common one is a difference of its own, and linked sets of ``a`` and ``b`` shingles
have at most ``(a + b) / 9``. A cell's ``excess`` is nine times the number of single
shingles before it, less the size of the set; if two excesses add up to more than zero,
the cell is no reason to compare the sets. Sets that share only a frequent passage
thus never meet.

Sets that offer a common cell are compared in two steps. First each is checked
against one leader per cell, which connects families of near copies with one check
per member. Then sets that share a cell but are not connected yet are checked against
each other. Before a check reads the sets, a sketch of 512 parity bits rules out most
pairs that are too far apart. No link between different components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import components
from .small import broadcast_if_small
from .spans import Texts, blocks, mix, shingles

SHINGLE_WORDS = 5
FREQUENT = 1 << 17
FLUSH = 4_000_000
SKETCH_WORDS = 8
CELL_BITS = 4
BROADCAST_KEYS = 1_000_000


def _by_text(of: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Order by text, then by value."""
    order = np.argsort(values)
    small = np.uint16 if len(of) and of[-1] < 1 << 16 else np.int64
    return order[np.argsort(of[order].astype(small), kind="stable")]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, ordered by both.

    A text with fewer than five words has all of them as its only shingle.
    """
    start, end, of = texts.words()
    words = texts.hashes(start, end)
    n = np.bincount(of, minlength=len(texts))
    hashes, begins = shingles(words, of, SHINGLE_WORDS)
    parts = [(of[begins], hashes)]
    for size in range(1, SHINGLE_WORDS):
        short = n[of] == size
        if short.any():
            hashes, begins = shingles(words[short], of[short], size)
            parts.append((of[short][begins], mix(hashes + np.uint64(size))))
    of, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    if len(parts) > 1:
        order = np.argsort(of, kind="stable")
        of, hashes = of[order], hashes[order]
    order = _by_text(of, hashes)
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def _sketch(of: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """512 parity bits per text: each shingle flips one."""
    bits = SKETCH_WORDS * 64
    place = of * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=n_texts * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8").reshape(n_texts, SKETCH_WORDS)


def _digests(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A number for each set of ``n`` hashes that equal sets share."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))])
    ends = np.cumsum(n)
    return mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def _per_text(table: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Run ``make(texts, other columns as arrays)`` on blocks of a table whose last column is the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in blocks(batch.column(batch.num_columns - 1), lower=True):
                others = [batch.column(k).slice(i, j - i) for k in range(batch.num_columns - 1)]
                yield make(block, *others)

    return table.mapInArrow(run, schema)


def _nodes(documents: DataFrame) -> DataFrame:
    """For every document: its id, set size, ``node`` (a digest of the set; null if empty), sketch and text key."""

    def make(block: Texts, doc_id: pa.Array, text_key: pa.Array) -> pa.RecordBatch:
        of, hashes = shingle_sets(block)
        n = np.bincount(of, minlength=len(block))
        node = _digests(hashes, n)
        sketch = pa.FixedSizeListArray.from_arrays(pa.array(_sketch(of, hashes, len(block)).ravel()), SKETCH_WORDS)
        return pa.record_batch(
            [doc_id, text_key, pa.array(n), pa.array(node, mask=n == 0), sketch.cast(pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "node", "sketch"],
        )

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return _per_text(keyed, make, "doc_id long, text_key long, n_shingles long, node long, sketch array<long>")


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and the logarithm of how often each occurs.

    They only decide which cells count as rare. A shingle left out of this list of
    fixed length makes more pairs to check, and no link is lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            often = n > 2
            return pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

        for batch in batches:
            for _, _, block in blocks(batch.column(0), lower=True):
                held.append(shingle_sets(block)[1])
                size += len(held[-1])
                if size > FLUSH:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    counted = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    shingle = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], (1 + np.log2(np.maximum(top["n"].to_numpy()[order], 1))).astype(np.uint64)


def offered_cells(of: np.ndarray, hashes: np.ndarray, level: np.ndarray, n: np.ndarray, band: np.ndarray) -> tuple:
    """Text number, key and excess of the ``n / 4 + 1`` rarest cells of each text.

    ``n`` and ``band`` hold a value per text; a negative band leaves the text out.
    Cells without shingles come last in the order and are offered only if needed.
    """
    inside = band[of] >= 0
    of, hashes, level = of[inside], hashes[inside], level[inside]
    if not len(of):
        return of, hashes, of
    bits = band + CELL_BITS
    cell = hashes >> (64 - bits[of]).astype(np.uint64)
    first = np.ones(len(of), bool)
    first[1:] = (of[1:] != of[:-1]) | (cell[1:] != cell[:-1])
    at = np.flatnonzero(first)
    alone = np.diff(at, append=len(of)) == 1
    of, cell = of[at], cell[at]
    key = mix(np.bitwise_xor.reduceat(hashes, at) + bits[of].astype(np.uint64))
    rarity = np.minimum.reduceat(level, at) << np.uint64(58) | key >> np.uint64(6)
    order = _by_text(of, rarity)
    offered = np.where(band >= 0, n // 4 + 1, 0)
    filled = np.bincount(of, minlength=len(n))
    start = (np.cumsum(filled) - filled)[of]
    singles = np.cumsum(alone[order]) - alone[order]
    excess = 9 * (singles - singles[start]) - n[of]
    some = np.arange(len(of)) - start < offered[of]
    texts, keys, excesses = [of[some]], [key[order[some]]], [excess[some]]
    for text in np.flatnonzero(filled < offered):
        empty = np.setdiff1d(np.arange(1 << bits[text]), cell[of == text])[: offered[text] - filled[text]]
        texts.append(np.full(len(empty), text))
        keys.append(mix(mix(empty.astype(np.uint64)) + np.uint64(bits[text]) + np.uint64(1 << 32)))
        excesses.append(np.full(len(empty), 9 * alone[of == text].sum() - n[text]))
    return np.concatenate(texts), np.concatenate(keys), np.concatenate(excesses)


def _cells(documents: DataFrame) -> DataFrame:
    """(cell, node, excess) for every cell that a document offers."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))

    def make(block: Texts) -> pa.RecordBatch:
        of, hashes = shingle_sets(block)
        n = np.bincount(of, minlength=len(block))
        known, often = frequent.value
        level = np.zeros(len(hashes), np.uint64)
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            level = np.where(known[at] == hashes, often[at], level)
        node = _digests(hashes, n)
        new = np.zeros(len(n), bool)  # equal sets offer the same cells
        new[np.unique(node, return_index=True)[1]] = True
        new &= n > 0
        own = np.where(new, np.frexp(np.maximum(n, 1))[1] - 1, -1)
        above = np.frexp(np.maximum(n * 5 // 4, 1))[1] - 1
        found = [offered_cells(of, hashes, level, n, own)]
        found.append(offered_cells(of, hashes, level, n, np.where(new & (above > own), above, -1)))
        text, key, excess = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.record_batch(
            [pa.array(key.view(np.int64)), pa.array(node[text]), pa.array(excess.astype(np.int64))], ["cell", "node", "excess"]
        )

    return _per_text(documents.select("text"), make, "cell long, node long, excess long")


def _near(a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets leave a link possible."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    apart = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0)
    )
    return (small * 100 >= large * 80) & (apart * 9 <= small + large)


def _linked(pairs: DataFrame, about: DataFrame, documents: DataFrame) -> DataFrame:
    """Of pairs (a, b) of nodes, those whose sets have a similarity of 0.8 or more."""
    known = about.select("node", F.struct("n", "sketch", "text_key").alias("of"))
    pairs = pairs.join(known.withColumnsRenamed({"node": "a", "of": "left"}), "a")
    pairs = pairs.join(known.withColumnsRenamed({"node": "b", "of": "right"}), "b")
    near = cut_lineage(
        pairs.where(_near("left", "right")).select(
            F.col("left.text_key").alias("x"), F.col("right.text_key").alias("y"), "a", "b", F.expr("left.n + right.n").alias("both")
        )
    )
    # Few texts need a check, and then the others aren't moved for it.
    wanted = near.select(F.col("x").alias("text_key")).union(near.select("y")).distinct()
    wanted = broadcast_if_small(wanted, BROADCAST_KEYS)

    def make(block: Texts, text_key: pa.Array) -> pa.RecordBatch:
        of, hashes = shingle_sets(block)
        ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(block)))]).astype(np.int32)
        return pa.record_batch(
            [text_key, pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))], ["text_key", "set"]
        )

    texts = documents.select(F.xxhash64("text").alias("text_key"), "text").join(wanted, "text_key", "left_semi")
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    sets = cut_lineage(_per_text(texts, make, "text_key long, set array<long>"))
    return (
        near.join(sets.withColumnsRenamed({"text_key": "y", "set": "_y"}), "y")
        .join(sets.withColumnsRenamed({"text_key": "x", "set": "_x"}), "x")
        .withColumn("common", F.size(F.array_intersect("_x", "_y")))
        .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * 80)
        .select("a", "b")
    )


def _grouped(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, _group) of every row; the group is null for texts without words."""
    nodes = cut_lineage(_nodes(documents))
    about = cut_lineage(
        nodes.where("node is not null")
        .groupBy("node")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    )
    shared = cut_lineage(_shared_cells(_cells(documents)))
    pairs = shared.select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = cut_lineage(_linked(pairs, about, documents))
    links = links.union(_linked(_unconnected(shared, components(links), about), about, documents))
    groups = components(links)
    grouped = nodes.join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    return cut_lineage(grouped.select("doc_id", "text_key", "n_shingles", "_group"))


def jaccard_components(documents: DataFrame) -> DataFrame:
    """Group documents that are connected by links of similarity 0.8 or more.

    Needs ``doc_id`` and ``text``; returns (doc_id, n_shingles, component_id), one row
    per input row, where the component is the smallest doc_id that links reach. Words
    are compared without the case of A to Z. Texts without words link with nothing;
    their component is their own doc_id. Rows with a null doc_id take part and get
    the smallest doc_id of their component, null if there is none.
    """
    grouped = _grouped(documents)
    least = grouped.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return grouped.join(least, "_group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_least")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every group of linked documents, with all columns.

    Rows are told apart by doc_id and text together, and of equal ones one stays. A
    null doc_id counts as the largest, so a group has one such row left if it has no
    other. Texts without words are in no group and stay.
    """
    grouped = _grouped(documents).where("_group is not null")
    place = F.struct(F.isnull("doc_id").alias("_null"), F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_key").alias("_text"))
    least = grouped.groupBy("_group").agg(F.min(place).alias("_least"))
    dropped = grouped.withColumn("_place", place).join(least, "_group").where("_place != _least").select("_place.*").distinct()
    copy = F.row_number().over(Window.partitionBy("_id", "_null", "_text").orderBy("_text"))
    return (
        documents.withColumn("_id", F.coalesce("doc_id", F.lit(0)))
        .withColumn("_null", F.isnull("doc_id"))
        .withColumn("_text", F.xxhash64("text"))
        .join(cut_lineage(dropped), ["_id", "_null", "_text"], "left_anti")
        .withColumn("_copy", copy)
        .where("_copy = 1")
        .select(*documents.columns)
    )


def _shared_cells(cells: DataFrame) -> DataFrame:
    """(cell, node, excess, leader) of the nodes that may be linked with another one by a cell.

    The leader of a cell is its node with the least excess. It has no row of its own.
    """
    least = F.min(F.struct("excess", "node")).over(Window.partitionBy("cell"))
    return (
        cells.withColumn("_least", least)
        .where("node != _least.node and excess + _least.excess <= 0")
        .select("cell", "node", "excess", F.col("_least.node").alias("leader"))
        .distinct()
    )


def _unconnected(shared: DataFrame, groups: DataFrame, about: DataFrame) -> DataFrame:
    """Pairs of nodes that a cell may link but that lie in different components.

    Sizes and sketches are compared within the join, so that sets which only share a
    frequent cell leave no rows, however many they are.
    """
    placed = shared.join(groups, "node", "left").select("cell", "node", "excess", F.coalesce("component", "node").alias("part"))
    several = placed.groupBy("cell").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a != _b")
    placed = placed.join(several.select("cell"), "cell").join(about.select("node", "n", "sketch"), "node")
    placed = cut_lineage(placed.select("cell", "part", "node", "excess", "n", "sketch"))
    left, right = placed.alias("left"), placed.alias("right")
    apart = F.expr("left.cell = right.cell and left.part < right.part and left.excess + right.excess <= 0")
    return left.join(right, apart & _near("left", "right")).select(F.col("left.node").alias("a"), F.col("right.node").alias("b")).distinct()
