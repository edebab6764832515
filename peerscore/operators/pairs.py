"""Exact pairing of attempts within cohorts.

The pair step is quadratic in cohort size, so it is written as an equi-join
that Spark can spread over many tasks, with two exact devices:

* **Grid blocking.** Two attempts can only pass the gap test if they differ by
  at most ``max_gap`` on each of the first ``k`` dimensions (every attempt of a
  qualified cohort has them). Each attempt gets a grid cell
  ``floor(score / width)`` on those dimensions, with ``width`` a hair above
  ``max_gap``; a passing pair then lies in equal or adjacent cells. One side
  is replicated to the lexicographically non-negative half of the neighbour
  offsets, so every candidate pair meets exactly once per orientation.
  Scores are clamped to a bounded range before division, which keeps cells
  exact in double arithmetic and never separates two close scores.
* **Tiles.** A grid cell with more than ``tile_rows`` attempts is cut into
  ``B x B`` tiles by a hash of the row key, so its work spreads over ``B^2``
  join keys instead of one. Every attempt is sent ``B`` times, so ``B`` grows with
  the square root of the cell's size: a tile then compares at most ``tile_rows``
  pairs per attempt of the cell. Adaptive skew handling sees input bytes,
  not quadratic output, so it cannot do this alone.

Both devices only decide which task compares a pair; the gap and similarity
rules are applied afterwards to every candidate, so results never change.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig

#: Attempts are clamped to +-(width * 2**40) before the cell division, so cell
#: numbers stay exact integers in double arithmetic.
_CELL_RANGE = float(2**40)
#: Cell width is max_gap times this factor: rounding in ``left - right`` can
#: admit a true gap a few ulps above max_gap, which the factor absorbs.
_WIDTH_MARGIN = 1.001

#: Tasks that list all pairs, for each core; more of them even out the work.
TASKS_PER_CORE = 8

PAIR_COLUMNS = ["tenant_id", "test_id", "left_key", "right_key", "left_user", "right_user"]


def half_offsets(k: int) -> list[tuple[int, ...]]:
    """Neighbour offsets in {-1, 0, 1}^k that are lexicographically >= 0, zero first."""
    offs = [o for o in itertools.product((-1, 0, 1), repeat=k) if o >= (0,) * k]
    return sorted(offs, key=lambda o: (any(o), o))


def block_dims_for(cfg: SimilarityConfig, max_gap: float | None = None, min_dims: int | None = None) -> int:
    """Number of leading dimensions used for grid blocking (0 disables it)."""
    gap = cfg.max_gap if max_gap is None else max_gap
    dims = cfg.min_dims if min_dims is None else min_dims
    if not (gap > 0 and math.isfinite(gap)):
        return 0
    return max(0, min(cfg.block_dims, dims))


def _cells(k: int, width: float) -> list[Column]:
    limit = width * _CELL_RANGE
    return [
        F.floor(F.least(F.greatest(F.get(F.col("scores"), d), F.lit(-limit)), F.lit(limit)) / F.lit(width)).alias(
            f"_c{d}"
        )
        for d in range(k)
    ]


def _finite_prefix(k: int) -> Column:
    cond = F.lit(True)
    for d in range(k):
        x = F.get(F.col("scores"), d)
        cond = cond & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return cond


def tiles_per_side(attempts: Column, cfg: SimilarityConfig = DEFAULT) -> Column:
    """Into how many tiles each side of a grid cell is cut; every attempt is sent as many times."""
    return F.greatest(F.lit(1), F.ceil(F.sqrt(attempts / F.lit(cfg.tile_rows)))).cast("int")


def candidate_pairs(
    qualified: DataFrame,
    cfg: SimilarityConfig = DEFAULT,
    *,
    max_gap: float | None = None,
    block_min_dims: int | None = None,
    carry: tuple[str, ...] = (),
    different_users: bool = False,
    first: Column | None = None,
) -> DataFrame:
    """Unordered pairs of distinct qualified attempts of one cohort.

    ``qualified`` needs ``source_key``, ``tenant_id``, ``test_id``, ``user_id``
    and ``scores``, and every attempt must have at least ``cfg.min_dims``
    scores (or ``block_min_dims``), as :func:`peerscore.operators.cohorts.qualify`
    guarantees: the grid and the in-join gap checks read those positions.
    The pairs are those that can pass the gap test at ``max_gap``: a superset of the pairs
    that do. ``left`` is the smaller row key.
    Output: the pair columns, ``left_scores``, ``right_scores``, and for each
    name in ``carry`` a ``left_``/``right_`` copy. With ``different_users``
    pairs of one person are rejected inside the join, so a cohort full of one
    person's re-loaded copies never materialises their pairs.
    Of every pair one attempt, chosen by cell and key, comes first. With ``first``, a
    condition on attempts, only pairs are returned whose first attempt meets it; its key
    is returned as ``first_key``. A random share of attempts so gives that share of pairs.
    """
    gap = cfg.max_gap if max_gap is None else max_gap
    k = block_dims_for(cfg, gap, block_min_dims)
    width = gap * _WIDTH_MARGIN if k else 1.0
    base = qualified.select(*COHORT, "source_key", "user_id", "scores", *carry)
    if k:
        base = base.where(_finite_prefix(k)).select("*", *_cells(k, width))
    cell_cols = [f"_c{d}" for d in range(k)]
    cell_key = [*COHORT, *cell_cols]
    # The count table has one small row per occupied cell.
    cells = base.groupBy(*cell_key).agg(tiles_per_side(F.count(F.lit(1)), cfg).alias("_tiles"))

    def tile_of(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col("_tiles")).cast("int")

    every_tile = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))

    offsets = half_offsets(k)
    left = (base if first is None else base.where(first)).select(
        *COHORT,
        F.col("source_key").alias("l_key"),
        F.col("user_id").alias("l_user"),
        F.col("scores").alias("l_scores"),
        *[F.col(c).alias(f"l_{c}") for c in carry],
        *cell_cols,
    )
    if k:
        off = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets]))
        left = left.select("*", off.alias("_off"))
        left = left.select(
            *[c for c in left.columns if c not in cell_cols and c != "_off"],
            *[(F.col(c) + F.get(F.col("_off"), d)).alias(c) for d, c in enumerate(cell_cols)],
            F.exists("_off", lambda v: v != 0).alias("_shifted"),
        )
    else:
        left = left.withColumn("_shifted", F.lit(False))
    # Joining the target cell's tile count also drops replicas aimed at empty cells.
    left = left.join(cells, cell_key).select("*", tile_of("l_key").alias("_ti"), every_tile.alias("_tj")).drop("_tiles")
    right = base.join(cells, cell_key).select(
        *COHORT,
        F.col("source_key").alias("r_key"),
        F.col("user_id").alias("r_user"),
        F.col("scores").alias("r_scores"),
        *[F.col(c).alias(f"r_{c}") for c in carry],
        *cell_cols,
        every_tile.alias("_ti"),
        tile_of("source_key").alias("_tj"),
    )
    keys = [*COHORT, *cell_cols, "_ti", "_tj"]
    cond = [left[c] == right[c] for c in keys]
    if k:
        # Every attempt has at least min_dims scores, so on those positions the
        # gap test is symmetric and rejects candidates inside the join, in
        # generated code, before any output row or array fold. Positions outside
        # the grid come first, as they reject most.
        checked = min(PREFILTER_POSITIONS, block_min_dims if block_min_dims is not None else cfg.min_dims)
        for i in [*range(k, checked), *range(min(k, checked))]:
            cond.append(F.abs(F.get(left["l_scores"], i) - F.get(right["r_scores"], i)) <= F.lit(gap))
    cond.append((left["l_key"] < right["r_key"]) | (left["_shifted"] & (left["l_key"] != right["r_key"])))
    if different_users:
        cond.append(left["l_user"] != right["r_user"])
    # Both sides grow with the data (one is replicated to neighbour cells and
    # tiles), so they are never broadcast: a sort-merge join spills if needed.
    joined = left.hint("merge").join(right, cond).select(
        *[left[c] for c in COHORT],
        *[c for c in left.columns if c not in COHORT and c not in keys],
        *[right[c] for c in right.columns if c not in keys],
    )
    swap = F.col("l_key") > F.col("r_key")

    def pick(a: str, b: str) -> tuple[Column, Column]:
        return F.when(swap, F.col(b)).otherwise(F.col(a)), F.when(swap, F.col(a)).otherwise(F.col(b))

    out = []
    for name, (lc, rc) in {
        "key": ("l_key", "r_key"),
        "user": ("l_user", "r_user"),
        "scores": ("l_scores", "r_scores"),
        **{c: (f"l_{c}", f"r_{c}") for c in carry},
    }.items():
        lv, rv = pick(lc, rc)
        out += [lv.alias(f"left_{name}"), rv.alias(f"right_{name}")]
    if first is not None:
        out.append(F.col("l_key").alias("first_key"))
    return joined.select(*COHORT, *out)


def gap_diffs(left: Column, right: Column) -> Column:
    """Left minus right score at each left position; a missing right score is 0."""
    return F.transform(left, lambda x, i: x - F.coalesce(F.get(right, i), F.lit(0.0)))


def gap_sum_squares(left: Column, right: Column, max_gap: float) -> Column:
    """Sum of squared diffs if every ``|diff| <= max_gap``, else null.

    One fold does the gap test and the distance together. NaN compares above
    every number in Spark, so a NaN diff fails the test.
    """
    return F.aggregate(
        gap_diffs(left, right),
        F.lit(0.0),
        lambda s, x: F.when(F.abs(x) <= F.lit(max_gap), s + x * x),
    )


def similarity_of(distance: Column, decay: float) -> Column:
    """``1 / (1 + decay * distance) * 100``, evaluated in that order."""
    return F.lit(1.0) / (F.lit(1.0) + F.lit(decay) * distance) * F.lit(100.0)


#: Leading positions on which the gap test also runs inside the join condition.
PREFILTER_POSITIONS = 8


def score_pairs(pairs: DataFrame, cfg: SimilarityConfig = DEFAULT, max_gap: float | None = None) -> DataFrame:
    """Add ``distance`` and ``similarity`` to pairs passing the gap test; drop the others."""
    gap = cfg.max_gap if max_gap is None else max_gap
    fused = pairs.select(
        "*", F.explode(F.array(gap_sum_squares(F.col("left_scores"), F.col("right_scores"), gap))).alias("_ss")
    )
    return (
        fused.where(F.col("_ss").isNotNull())
        .withColumn("distance", F.sqrt("_ss"))
        .withColumn("similarity", similarity_of(F.col("distance"), cfg.decay))
        .drop("_ss")
    )


def keep_similar(scored: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs whose similarity is strictly above ``min_similarity`` and not NaN."""
    return scored.where((F.col("similarity") > F.lit(min_similarity)) & ~F.isnan("similarity"))


def similar_pairs(qualified: DataFrame, cfg: SimilarityConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Matching pairs of different people, scored; one row per unordered attempt pair."""
    pairs = candidate_pairs(qualified, cfg, carry=carry, different_users=True)
    return keep_similar(score_pairs(pairs, cfg), cfg.min_similarity).select(
        *PAIR_COLUMNS, *[f"{s}_{c}" for c in carry for s in ("left", "right")], "distance", "similarity"
    )


def cohort_pairs(qualified: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Every unordered pair of qualified attempts of a cohort, same person included.

    Attempts are dealt over blocks by the rank of their key, and every two blocks meet
    once. Left keys are then smaller by the order of the blocks, so most pairs leave the
    join as they are, without comparing or swapping their keys.
    """
    keyed = qualified.where(F.col("source_key").isNotNull()).select(*COHORT, "source_key", "user_id")
    rank = F.rank().over(Window.partitionBy(*COHORT).orderBy("source_key"))
    size = F.count(F.lit(1)).over(Window.partitionBy(*COHORT))
    blocks = tiles_per_side(F.col("_size"), cfg)
    dealt = keyed.select("*", rank.alias("_rank"), size.alias("_size")).select(
        *keyed.columns, blocks.alias("_blocks"), F.floor((F.col("_rank") - 1) * blocks / F.col("_size")).cast("int").alias("_block")
    )
    group = [*COHORT, "_low", "_high"]
    # The work grows with the square of a block, so small partitions aren't merged by their bytes.
    tasks = TASKS_PER_CORE * qualified.sparkSession.sparkContext.defaultParallelism

    def side(name: str, own: str, other: str, others: Column) -> DataFrame:
        return dealt.select(
            *COHORT,
            F.col("source_key").alias(f"{name}_key"),
            F.col("user_id").alias(f"{name}_user"),
            F.col("_block").alias(own),
            F.explode(others).alias(other),
        ).repartition(tasks, *group)

    left = side("left", "_low", "_high", F.sequence("_block", F.col("_blocks") - 1))
    right = side("right", "_high", "_low", F.sequence(F.lit(0), "_block"))
    met = left.hint("merge").join(right, group)
    return met.where("_low < _high or left_key < right_key").select(*PAIR_COLUMNS)


def exclude_same_user(pairs: DataFrame) -> DataFrame:
    """Pairs whose attempts belong to different people (padded ids compared exactly)."""
    return pairs.where(F.col("left_user") != F.col("right_user"))


def filter_max_gap(qualified: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Pairs of different people within ``max_gap`` on every dimension, with the largest gap."""
    pairs = candidate_pairs(qualified, cfg, different_users=True)
    diffs = F.transform(gap_diffs(F.col("left_scores"), F.col("right_scores")), lambda x: F.abs(x))
    with_max = pairs.select("*", F.explode(F.array(F.array_max(diffs))).alias("max_diff"))
    return with_max.where(F.col("max_diff") <= F.lit(cfg.max_gap)).select(
        *COHORT, "left_key", "right_key", "max_diff"
    )


def mirror_pairs(matches: DataFrame) -> DataFrame:
    """Each match in both directions, both carrying the unswapped keys and score."""
    both = F.explode(
        F.array(
            F.struct(F.col("left_user").alias("user_id"), F.col("right_user").alias("other_user_id")),
            F.struct(F.col("right_user").alias("user_id"), F.col("left_user").alias("other_user_id")),
        )
    )
    return matches.select(*COHORT, both.alias("_d"), "left_key", "right_key", "similarity").select(
        *COHORT, "_d.user_id", "_d.other_user_id", "left_key", "right_key", "similarity"
    )


def resolved_matches(matches: DataFrame) -> DataFrame:
    """One similarity per ordered pair of people: of several matches the one with the greatest keys.

    Retakes can match the same two people more than once. The undirected pairs of people
    are aggregated first and then mirrored, so the shuffle carries half the rows. The
    winning match's ``left_key`` and ``right_key`` are kept.
    """
    lo = F.least("left_user", "right_user")
    hi = F.greatest("left_user", "right_user")
    people = matches.groupBy(*COHORT, lo.alias("_a"), hi.alias("_b")).agg(
        F.max(F.struct("left_key", "right_key", "similarity")).alias("_w")
    )
    both = F.explode(
        F.array(
            F.struct(F.col("_a").alias("user_id"), F.col("_b").alias("other_user_id")),
            F.struct(F.col("_b").alias("user_id"), F.col("_a").alias("other_user_id")),
        )
    )
    return people.select(*COHORT, both.alias("_d"), "_w").select(
        *COHORT, "_d.user_id", "_d.other_user_id", "_w.similarity", "_w.left_key", "_w.right_key"
    )
