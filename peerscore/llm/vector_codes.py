"""Short codes for vectors: each of a few parts is replaced by its nearest codebook entry.

Codebooks are learned by k-means in whole numbers, so results are exact and don't depend
on how Spark divides the work. Vectors are held in blocks of a few thousand, with one
ball tree for each part, built once. Trees grow middle-out by the anchors hierarchy:
anchors far from each other take the points nearest to them, then they are joined in
pairs up to the root, and each one's points are divided further down in the same way.

Every ball knows the number and the sum of its points. On the way down it inherits the
entries that can still be nearest to any of its points. Once a single entry is left, the
ball is wholly owned and adds its number and sum to that entry without a look at its points.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Whole components are held within this bound, so that no distance overflows.
LIMIT = 1 << 26
BLOCK = 4096
LEAF = 32

_BLOCKS = "vec_id array<string>, label array<string>, trees array<binary>"


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points from entries."""
    reach = np.abs(points).max(initial=0) + np.abs(entries).max(initial=0)
    # Doubles, which multiply much faster, are exact up to 2**53.
    kind = np.float64 if float(reach) ** 2 * points.shape[1] < 2.0**53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


class Ball:
    """A set of points with their number, sum, centre and radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, children: tuple[Ball, ...] = ()):
        own = points[rows]
        self.rows, self.children, self.sum = rows, children, own.sum(0)
        self.centre = self.sum / len(rows)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(1).max()))


def anchor_groups(points: np.ndarray, rows: np.ndarray, count: int) -> list[np.ndarray]:
    """Divide rows among at most ``count`` anchors, each new one being the point farthest from its anchor."""
    own = points[rows].astype(np.float64)
    anchors, owner = [own[0]], np.zeros(len(rows), np.int64)
    away = np.sqrt(((own - own[0]) ** 2).sum(1))
    while len(anchors) < count and away.max() > 0:
        new = own[away.argmax()]
        apart = np.sqrt(((np.array(anchors) - new) ** 2).sum(1))
        # A point closer to its anchor than half the way to the new one stays there.
        asked = np.flatnonzero(away > apart[owner] / 2)
        to_new = np.sqrt(((own[asked] - new) ** 2).sum(1))
        taken = to_new < away[asked]
        owner[asked[taken]], away[asked[taken]] = len(anchors), to_new[taken]
        anchors.append(new)
    return [rows[owner == i] for i in range(len(anchors)) if (owner == i).any()]


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The ball tree of some rows."""
    groups = anchor_groups(points, rows, int(np.sqrt(len(rows)))) if len(rows) > LEAF else []
    if len(groups) < 2:
        return Ball(points, rows)
    balls = [grow(points, g) for g in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    # Size of the ball around each pair; a joined ball takes one place and closes the other.
    size = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        i, j = np.unravel_index(size.argmin(), size.shape)
        balls[i] = Ball(points, np.concatenate([balls[i].rows, balls[j].rows]), (balls[i], balls[j]))
        centres[i], radii[i], radii[j] = balls[i].centre, balls[i].radius, np.inf
        size[i] = size[:, i] = np.sqrt(((centres - centres[i]) ** 2).sum(1)) + radii + radii[i]
        size[i, i] = size[j] = size[:, j] = np.inf
    return balls[i]


def store_tree(points: np.ndarray) -> bytes:
    """A ball tree as bytes: points in the order of the tree, and its balls from the root on.

    Each ball is followed by those inside it; ``skip`` is the number of the next ball
    that isn't.
    """
    balls, order = [], []

    def visit(ball: Ball) -> None:
        own = [len(order), 0, 0, ball]
        balls.append(own)
        if ball.children:
            for child in ball.children:
                visit(child)
        else:
            order.extend(ball.rows)
        own[1], own[2] = len(order), len(balls)

    visit(grow(points, np.arange(len(points))))
    out = io.BytesIO()
    np.savez(
        out,
        order=np.array(order, np.int32),
        points=points[order].astype(np.int32),
        spans=np.array([b[:3] for b in balls], np.int32),
        sums=np.array([b[3].sum for b in balls]),
        radii=np.array([b[3].radius for b in balls]),
    )
    return out.getvalue()


def possible(centre: np.ndarray, radius: float, entries: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Entries of ``among`` that can be nearest to some point within the ball."""
    listed = entries[among].astype(np.float64)
    squares = (listed * listed).sum(1)
    best = (squares - 2 * (listed @ centre)).argmin()
    toward = listed - listed[best]
    # How far the ball reaches toward an entry, against the plane half-way to the best one.
    reach = toward @ centre + radius * np.sqrt((toward * toward).sum(1))
    doubt = 1e-9 * (1 + squares + squares[best] + centre @ centre)
    return among[reach + doubt >= (squares - squares[best]) / 2]


def owners(tree: dict, entries: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray | int]]:
    """Go down a tree and yield (ball, first, last, owner) for balls and leaves that cover all points.

    The owner is one entry for a wholly owned ball, or each point's entry in a leaf. At
    equal distances the entry with the lower number is nearest.
    """
    spans, sums, radii = tree["spans"], tree["sums"], tree["radii"]
    # Of equal entries only the first can own anything.
    waiting = [(0, np.sort(np.unique(entries, axis=0, return_index=True)[1]))]
    while waiting:
        ball, among = waiting.pop()
        first, last, skip = spans[ball]
        among = possible(sums[ball] / (last - first), radii[ball], entries, among)
        if len(among) == 1:
            yield ball, first, last, int(among[0])
        elif skip == ball + 1:
            yield ball, first, last, among[distances(tree["points"][first:last], entries[among]).argmin(1)]
        else:
            inside = ball + 1
            while inside < skip:
                waiting.append((inside, among))
                inside = spans[inside][2]


def _load(tree: bytes) -> dict:
    with np.load(io.BytesIO(tree)) as stored:
        return dict(stored)


def _whole(vectors: pd.Series, width: int) -> np.ndarray:
    """Components times 1,024, rounded down, with zeros after the end of shorter vectors."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.clip(np.floor(out * SCALE), -LIMIT, LIMIT).astype(np.int64)


def _build(batches: Iterator[pd.DataFrame], width: int, parts: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            block = batch.iloc[at : at + BLOCK]
            split = np.split(_whole(block["vector"], width), parts, axis=1)
            trees = [store_tree(p) for p in split]
            yield pd.DataFrame({"vec_id": [block["vec_id"].tolist()], "label": [block["label"].tolist()], "trees": [trees]})


def _sum_up(blocks: Iterator[pd.DataFrame], codebooks: np.ndarray) -> Iterator[pd.DataFrame]:
    """Number and sum of the points nearest to every entry, for all blocks of a task."""
    counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
    for frame in blocks:
        for trees in frame["trees"]:
            for part, stored in enumerate(trees):
                tree = _load(stored)
                for ball, first, last, owner in owners(tree, codebooks[part]):
                    if isinstance(owner, int):
                        counts[part, owner] += last - first
                        sums[part, owner] += tree["sums"][ball]
                    else:
                        np.add.at(counts[part], owner, 1)
                        np.add.at(sums[part], owner, tree["points"][first:last])
    part, entry = np.nonzero(counts)
    if len(part):
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})


def _encode(blocks: Iterator[pd.DataFrame], codebooks: np.ndarray) -> Iterator[pd.DataFrame]:
    for frame in blocks:
        for ids, labels, trees in zip(frame["vec_id"], frame["label"], frame["trees"]):
            codes, error = np.zeros((len(ids), len(trees)), np.int64), np.zeros(len(ids), np.int64)
            for part, stored in enumerate(trees):
                tree, entries = _load(stored), codebooks[part]
                nearest = np.zeros(len(ids), np.int64)
                for _, first, last, owner in owners(tree, entries):
                    nearest[first:last] = owner
                codes[tree["order"], part] = nearest
                error[tree["order"]] += ((tree["points"] - entries[nearest]) ** 2).sum(1)
            yield pd.DataFrame({"vec_id": ids, "label": labels, "codes": list(codes), "error": error})


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector of the rows whose vector is there and holds finite numbers only."""
    infinite = F.lit(float("inf"))
    fine = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != infinite), F.lit(False)))
    rows = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & fine)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes for rows with vec_id, label and vector, and the codebooks (part, entry, component).

    Codebooks start from the vectors with the ``entries`` smallest vec_ids, null first. A
    round gives every part to its nearest entry and moves each entry to the mean of its
    parts, rounded down; an entry without parts stays. Returns vec_id, label,
    codes (an entry for each part) and error (squared distances, added up). Rows whose
    vector is null or holds null or non-finite components are left out. Vectors that are
    shorter than others, or don't divide evenly, count as filled up with zeros.
    """
    rows = usable(vectors)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-max(longest, 1) // parts) * parts
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").toPandas()["vector"]
    codebooks = np.stack(np.split(_whole(first, width), parts, axis=1))
    # As text, ids and labels pass through pandas unchanged.
    texts = rows.select(*[F.col(c).cast("string").alias(c) for c in ("vec_id", "label")], "vector")
    blocks = cut_lineage(texts.mapInPandas(partial(_build, width=width, parts=parts), _BLOCKS))
    size = width // parts
    for _ in range(rounds):
        found = blocks.select("trees").mapInPandas(
            partial(_sum_up, codebooks=codebooks), "part int, entry int, n long, sums array<long>"
        )
        totals = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)])
        # One row for every entry, whatever the number of vectors.
        for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), totals.alias("sums")).collect():
            codebooks[r["part"], r["entry"]] = np.array(r["sums"]) // r["n"]
    coded = blocks.mapInPandas(
        partial(_encode, codebooks=codebooks), "vec_id string, label string, codes array<int>, error long"
    )
    ids = [F.col(c).cast(rows.schema[c].dataType).alias(c) for c in ("vec_id", "label")]
    return coded.select(*ids, "codes", "error"), codebooks


def restore(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Approximate vectors from rows of codes."""
    parts = [book[codes[:, i]] for i, book in enumerate(codebooks)]
    return (np.concatenate(parts, axis=1) + 0.5) / SCALE
