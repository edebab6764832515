"""The blocked, tiled pair join against a brute-force pairing in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from peerscore.config import DEFAULT, SimilarityConfig
from peerscore.operators import attempts as att
from peerscore.operators import cohorts, pairs
from tests.helpers import wide_table


def brute_matches(rows, cfg):
    """All matches by the job's rules, computed pair by pair."""
    atts = []
    for key, user, scores in rows:
        vals = [float(s) for s in scores]
        atts.append((key, user.ljust(cfg.id_width, "*") if len(user) < cfg.id_width else user, vals))
    if not atts or min(len(v) for _, _, v in atts) < cfg.min_dims:
        return {}
    percent = any(x > cfg.scale_cutoff and not math.isnan(x) for _, _, v in atts for x in v)
    floor = cfg.min_mean_percent if percent else cfg.min_mean_ten

    def mean(v):
        s = 0.0
        for x in v:
            s += x
        return s / len(v)

    elig = [a for a in atts if math.isnan(mean(a[2])) or mean(a[2]) >= floor]
    if len(elig) < 2:
        return {}
    out = {}
    for a in elig:
        for b in elig:
            if not a[0] < b[0] or a[1] == b[1]:
                continue
            ss, ok = 0.0, True
            for i, x in enumerate(a[2]):
                d = x - (b[2][i] if i < len(b[2]) else 0.0)
                if not abs(d) <= cfg.max_gap:
                    ok = False
                    break
                ss += d * d
            if not ok:
                continue
            sim = 1.0 / (1.0 + cfg.decay * math.sqrt(ss)) * 100.0
            if sim > cfg.min_similarity:
                out[(a[0], b[0])] = sim
    return out


def make_rows(seed, n=40, dims=12):
    rnd = random.Random(seed)
    rows = []
    centres = [rnd.uniform(6, 9) for _ in range(3)]
    for i in range(n):
        c = rnd.choice(centres)
        width = dims + rnd.choice([0, 0, 0, 1, 2])
        vals = [round(c + rnd.uniform(-1.5, 1.5), 1) for _ in range(width)]
        # Made-up odd values: NaN, infinities, a huge value, a negative one.
        if i % 11 == 3:
            vals[rnd.randrange(width)] = float("nan")
        if i % 13 == 5:
            vals[0] = rnd.choice([float("inf"), -float("inf"), 1e300, -4.0])
        rows.append((f"k{i:03d}", f"u{i % 29}", [repr(v) if not math.isinf(v) else ("Infinity" if v > 0 else "-Infinity") for v in vals]))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("block_dims,tile_rows", [(0, 4096), (1, 4096), (2, 7), (3, 1)])
def test_blocked_tiled_join_equals_brute_force(spark, seed, block_dims, tile_rows):
    cfg = SimilarityConfig(block_dims=block_dims, tile_rows=tile_rows)
    rows = make_rows(seed)
    df = wide_table(spark, rows)
    qualified = cohorts.qualify(att.attempts(df, cfg), cfg)
    got = {(r.left_key, r.right_key): r.similarity for r in pairs.similar_pairs(qualified, cfg).collect()}
    parsed = [(k, u, [float(x) for x in s]) for k, u, s in rows]
    want = brute_matches([(k, u, [repr(x) for x in v]) for k, u, v in parsed], cfg)
    assert got == want


def test_unblocked_pairs_are_all_pairs(spark):
    cfg = SimilarityConfig(tile_rows=3)
    rows = [(f"k{i}", f"u{i % 4}", ["8"] * 10) for i in range(9)]
    qualified = cohorts.qualify(att.attempts(wide_table(spark, rows), cfg), cfg)
    got = pairs.cohort_pairs(qualified, cfg).collect()
    assert len(got) == 9 * 8 // 2
    assert all(r.left_key < r.right_key for r in got)
    assert len({(r.left_key, r.right_key) for r in got}) == len(got)


def test_all_pairs_of_a_cohort_are_spread_over_tasks(spark):
    cfg = SimilarityConfig(tile_rows=3)
    keys = [f"k{i % 25:02d}" for i in range(40)]  # some keys come twice
    rows = [(k, f"u{i}", ["8"] * 10) for i, k in enumerate(keys)]
    qualified = cohorts.qualify(att.attempts(wide_table(spark, rows), cfg), cfg)
    got = pairs.cohort_pairs(qualified, cfg).withColumn("task", F.spark_partition_id()).collect()
    want = sorted((a, b, u, v) for a, u, _ in rows for b, v, _ in rows if a < b)
    assert sorted((r.left_key, r.right_key, r.left_user.strip("*"), r.right_user.strip("*")) for r in got) == want
    assert len({r.task for r in got}) > 4


def test_half_offsets_cover_each_neighbour_once():
    for k in range(4):
        offs = set(pairs.half_offsets(k))
        assert len(offs) == (3**k + 1) // 2
        for d in __import__("itertools").product((-1, 0, 1), repeat=k):
            found = (d in offs) + (tuple(-x for x in d) in offs)
            assert found == (2 if not any(d) else 1)


def test_plan_has_no_cartesian_product_or_python(spark):
    rows = make_rows(3, n=10)
    qualified = cohorts.qualify(att.attempts(wide_table(spark, rows)))
    plan = pairs.similar_pairs(qualified)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_copies_of_an_attempt_grow_slower_than_its_cell(spark):
    sizes = spark.createDataFrame([(1,), (50,), (51,), (5000,), (500000,)], "n long")
    tiles = sizes.select(pairs.tiles_per_side(F.col("n"), DEFAULT.with_(tile_rows=50)).alias("t"))
    assert [r["t"] for r in tiles.collect()] == [1, 1, 2, 10, 100]
