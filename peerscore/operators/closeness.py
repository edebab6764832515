"""Pairs of a cohort measured in bulk: far more pairs are looked at than match.

Spark deals the attempts of each cohort over blocks of bounded size; every two blocks meet
in one group, whose score vectors are compared as arrays. Only pairs that nowhere differ by
more than the allowed gap leave the group, with their widest gap and their distance, so
neither the vectors nor the rejected pairs are shuffled or joined row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import pairs

#: Pairs compared at once; their arrays stay in the processor's cache.
_AT_ONCE = 1 << 17
_ROWS_AT_ONCE = 256
#: Columns compared for every pair; the others only for pairs that are close on these.
_FIRST_COLUMNS = 4
#: Pairs returned in one batch, at least.
_BATCH = 1 << 16
#: Scores beyond this many gaps count as equal in the first, rough comparison.
_ROUGH_RANGE = 1e5

#: What the pair join calls the columns of an attempt.
PAIR_NAMES = {"source_key": "key", "user_id": "user"}
#: Left and right row numbers of pairs, and a measure of each pair by name.
Found = tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]


def _table_of_scores(rows: pa.Table, places: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores (0 where missing) and which are there, with one row per position.

    ``places`` names a column that numbers each score's row; only numbers in use get one.
    """
    scores = rows["scores"].chunk(0)
    lengths = pc.list_value_length(scores).to_numpy(zero_copy_only=False)
    attempt = np.repeat(np.arange(len(lengths)), lengths)
    if places is None:
        place = np.arange(len(attempt)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    else:
        place = np.unique(rows[places].chunk(0).flatten().to_numpy(zero_copy_only=False), return_inverse=True)[1]
    values = np.zeros((int(place.max(initial=-1)) + 1, len(lengths)))
    filled = np.zeros(values.shape, dtype=bool)
    values[place, attempt] = scores.flatten().to_numpy(zero_copy_only=False)
    filled[place, attempt] = True
    return values, filled


def _telling(known: np.ndarray) -> np.ndarray:
    """Columns by how many pairs they should reject: widely spread ones that most attempts have."""
    usable = np.isfinite(known)
    share = usable.mean(axis=1)
    values = np.where(usable, known, 0.0)
    mean = values.sum(axis=1) / np.maximum(usable.sum(axis=1), 1)
    spread = np.abs(np.where(usable, known - mean[:, None], 0.0)).mean(axis=1)
    return np.argsort(-spread * share**2, kind="stable")


def _rough(values: np.ndarray, filled: np.ndarray, max_gap: float) -> np.ndarray:
    """The most telling columns in units of the gap, in single precision; NaN where unknown."""
    known = np.where(filled, values, np.nan)
    known = known[_telling(known)[:_FIRST_COLUMNS]]
    return np.clip(known / (max_gap or 1.0), -_ROUGH_RANGE, _ROUGH_RANGE).astype(np.float32)


def _near(rough: np.ndarray, first: slice, second: slice, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of two ranges of attempts that may be close; none that is close is left out."""
    far = np.zeros((first.stop - first.start, second.stop - second.start), dtype=bool)
    apart = np.empty(far.shape, dtype=np.float32)
    for column in rough:
        np.subtract(column[first, None], column[None, second], out=apart)
        far |= np.abs(apart, out=apart) > limit
    a, b = np.divmod(np.flatnonzero(~far), max(far.shape[1], 1))
    return a + first.start, b + second.start


def _measure(
    values: np.ndarray, filled: np.ndarray, left: np.ndarray, right: np.ndarray, max_gap: float, by_name: bool = False
) -> Found:
    """The pairs that pass the gap test, with widest gap and distance, summed in column order.

    A column counts if the left attempt has it; ``by_name`` only if both have it. The
    number of columns that count is returned as ``shared``.
    """
    total, widest, shared = np.zeros(len(left)), np.zeros(len(left)), np.zeros(len(left), dtype=np.int32)
    for score, there in zip(values, filled, strict=True):
        counts = there[left] & there[right] if by_name else there[left]
        gap = np.where(counts, np.abs(score[left] - score[right]), 0.0)
        near = gap <= max_gap
        if not near.all():
            left, right, counts, gap = left[near], right[near], counts[near], gap[near]
            total, widest, shared = total[near], widest[near], shared[near]
        total, widest, shared = total + gap * gap, np.maximum(widest, gap), shared + counts
    return left, right, {"widest": widest, "distance": np.sqrt(total), "shared": shared}


def _people(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that order the attempts' keys, and that tell people apart."""
    return tuple(pc.rank(rows[c], tiebreaker="dense").to_numpy() for c in ("source_key", "user_id"))


def _ordered(key: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    swap = key[a] > key[b]
    return np.where(swap, b, a), np.where(swap, a, b)


def _limit(max_gap: float) -> float:
    """The gap in its own units, and a margin for rounding in single precision."""
    return (1.0 if max_gap else 0.0) + _ROUGH_RANGE * 2.0**-22


def _close_by_place(rows: pa.Table, max_gap: float) -> Iterator[Found]:
    """The close pairs of one group, whose scores are compared by position.

    Attempts are sorted by their most telling score, so that each meets only those near it.
    """
    values, filled = _table_of_scores(rows)
    key, user = _people(rows)
    rough, limit = _rough(values, filled, max_gap), _limit(max_gap)
    within = rows["_low"][0].as_py() == rows["_high"][0].as_py()
    second = np.zeros(len(rows), dtype=bool) if within else rows["_block"].to_numpy() == rows["_high"][0].as_py()
    order = np.lexsort((rough[0], second)) if len(rough) else np.argsort(second, kind="stable")
    rough = rough[:, order]
    n, border = len(rows), 0 if within else int(len(rows) - second.sum())
    if not within and border in (0, n):
        return  # one of the two blocks is empty
    lead = rough[0] if len(rough) else np.full(n, np.nan)
    known = border + int(np.count_nonzero(~np.isnan(lead[border:])))  # unknown scores are sorted last
    start, end = 0, border or n
    while start < end:
        # Within one block each attempt meets the later ones, else those of the other block.
        low, high = border or start, n
        if not np.isnan(lead[start]):
            low = max(low, border + int(np.searchsorted(lead[border:known], lead[start] - limit)))
            high = border + int(np.searchsorted(lead[border:known], lead[start] + limit, "right"))
        stop = min(end, start + max(1, min(_ROWS_AT_ONCE, _AT_ONCE // max(high - low + n - known, 1))))
        last = lead[stop - 1]
        if np.isnan(last):
            low, high = border or start, n
        else:
            high = border + int(np.searchsorted(lead[border:known], last + limit, "right"))
        for others in (slice(low, max(low, high)), slice(max(low, high, known), n)):
            a, b = _near(rough, slice(start, stop), others, limit)
            if within:
                later = a < b
                a, b = a[later], b[later]
            a, b = order[a], order[b]
            apart = (user[a] != user[b]) & (key[a] != key[b])
            yield _measure(values, filled, *_ordered(key, a[apart], b[apart]), max_gap)
        start = stop


def _close_by_name(rows: pa.Table, max_gap: float, min_dims: int) -> Iterator[Found]:
    """The close pairs of one group that have different dimensions, compared on those they share.

    Attempts are sorted by their set of dimensions, the most frequent set last: its
    attempts needn't meet each other.
    """
    values, filled = _table_of_scores(rows, "dims")
    if not len(values):
        return
    key, user = _people(rows)
    sets = np.packbits(filled, axis=0).T
    _, layout, size = np.unique(sets, axis=0, return_inverse=True, return_counts=True)
    layout = layout.reshape(-1)
    order = np.lexsort((layout, size[layout]))
    rough, limit = _rough(values, filled, max_gap)[:, order], _limit(max_gap)
    block, within = rows["_block"].to_numpy(), rows["_low"][0].as_py() == rows["_high"][0].as_py()
    n, start = len(rows), 0
    end = int(np.count_nonzero(layout != layout[order[-1]]))
    while start < end:
        stop = min(end, start + max(1, _AT_ONCE // (n - start)))
        a, b = _near(rough, slice(start, stop), slice(start, n), limit)
        later = a < b
        a, b = order[a[later]], order[b[later]]
        apart = (layout[a] != layout[b]) & (user[a] != user[b]) & (key[a] != key[b])
        if not within:
            apart &= block[a] != block[b]
        left, right, measures = _measure(values, filled, *_ordered(key, a[apart], b[apart]), max_gap, by_name=True)
        enough = measures["shared"] >= min_dims
        yield left[enough], right[enough], {k: v[enough] for k, v in measures.items()}
        start = stop


def _compare(columns: list[str], measures: list[str], close: Callable[[pa.Table], Iterator[Found]]) -> Callable:
    """The function that turns the attempts of one group into its close pairs."""

    def pairs_of(rows: pa.Table, found: list[Found]) -> pa.RecordBatch:
        left, right = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        cohort = [rows[c].chunk(0).take(pa.array(left)) for c in COHORT]
        sides = [rows[c].chunk(0).take(pa.array(side)) for c in columns for side in (left, right)]
        measured = [pa.array(np.concatenate([f[2][m] for f in found])) for m in measures]
        names = [*COHORT, *[f"{s}_{c}" for c in columns for s in ("left", "right")], *measures]
        return pa.RecordBatch.from_arrays([*cohort, *sides, *measured], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        found, size = [], 0
        with np.errstate(invalid="ignore", over="ignore"):
            for some in close(rows):
                found, size = [*found, some] if len(some[0]) else found, size + len(some[0])
                if size >= _BATCH:
                    yield pairs_of(rows, found)
                    found, size = [], 0
        if found:
            yield pairs_of(rows, found)

    return compare


def _in_groups(
    attempts: DataFrame,
    cfg: SimilarityConfig,
    needed: Sequence[str],
    carry: Sequence[str],
    measures: dict[str, str],
    close: Callable[[pa.Table], Iterator[Found]],
) -> DataFrame:
    """Deal the attempts of each cohort over blocks, and compare every two blocks in one group."""
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(cfg.block_rows)).cast("int").alias("_blocks")
    columns = dict.fromkeys(["source_key", "user_id", "scores", *needed, *carry])
    keyed = attempts.where(F.col("source_key").isNotNull()).select(*COHORT, *columns)
    own = F.pmod(F.xxhash64("source_key"), F.col("_blocks")).cast("int").alias("_block")
    dealt = keyed.join(keyed.groupBy(*COHORT).agg(blocks), COHORT).select(
        *keyed.columns, own, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    )
    group = [*COHORT, "_low", "_high"]
    met = dealt.select(
        *keyed.columns, "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")
    )
    # The work grows with the square of a group, so small partitions aren't merged by their bytes.
    tasks = 4 * attempts.sparkSession.sparkContext.defaultParallelism
    kinds = {f.name: f.dataType for f in keyed.schema}
    schema = T.StructType()
    for column in COHORT:
        schema.add(column, kinds[column])
    for column in carry:
        schema.add(f"left_{column}", kinds[column]).add(f"right_{column}", kinds[column])
    for name, kind in measures.items():
        schema.add(name, kind)
    compare = _compare(list(carry), list(measures), close)
    return met.repartition(tasks, *group).groupBy(*group).applyInArrow(compare, schema)


def close_pairs(
    attempts: DataFrame,
    cfg: SimilarityConfig = DEFAULT,
    carry: tuple[str, ...] = ("source_key", "user_id"),
) -> DataFrame:
    """Pairs of different people in a cohort that differ by at most ``max_gap`` on every score.

    Scores are compared as in the similarity job: by position, a missing right score being 0;
    left is the smaller ``source_key``.
    Returns the cohort, a ``left_`` and a ``right_`` copy of each column in ``carry``, the
    ``widest`` gap and the ``distance``.
    """
    measures = {"widest": "double", "distance": "double"}
    return _in_groups(attempts, cfg, (), carry, measures, partial(_close_by_place, max_gap=cfg.max_gap))


def close_by_dimension(
    attempts: DataFrame,
    cfg: SimilarityConfig = DEFAULT,
    carry: tuple[str, ...] = ("source_key", "user_id"),
) -> DataFrame:
    """Pairs of different people that are close on the dimensions they share, but don't have the same ones.

    ``attempts`` need ``dims``, the dimension of each score. The two share at least
    ``min_dims`` dimensions and differ by at most ``max_gap`` on each.
    Returns the columns of :func:`close_pairs` and ``shared``, the number of these dimensions.
    """
    measures = {"widest": "double", "distance": "double", "shared": "integer"}
    close = partial(_close_by_name, max_gap=cfg.max_gap, min_dims=cfg.min_dims)
    return _in_groups(attempts, cfg, ("dims",), carry, measures, close)


def similar_pairs(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Matching pairs of different people, scored: the rows of :func:`peerscore.operators.pairs.similar_pairs`.

    Each attempt is sent once per block of its cohort, not to every neighbouring grid cell.
    """
    return pairs.keep_similar(scored_pairs(attempts, cfg), cfg.min_similarity).select(
        *pairs.PAIR_COLUMNS, "distance", "similarity"
    )


def scored_pairs(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every pair of :func:`close_pairs` with its ``similarity``, under the names of the pair join."""
    names = {f"{s}_{old}": f"{s}_{new}" for s in ("left", "right") for old, new in PAIR_NAMES.items()}
    found = close_pairs(attempts, cfg, (*PAIR_NAMES, *carry)).withColumnsRenamed(names)
    return found.withColumn("similarity", pairs.similarity_of(F.col("distance"), cfg.decay))
