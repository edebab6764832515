"""Pairs measured in bulk against the row-by-row pair join."""

import itertools
import math
import random

import pytest

from peerscore.config import SimilarityConfig
from peerscore.operators import attempts as att
from peerscore.operators import closeness, cohorts, dimensions, pairs
from peerscore.plans import similarity
from tests.helpers import wide_table
from tests.test_pairs import make_rows


@pytest.mark.parametrize("block_rows", [6, 1000])
def test_bulk_comparison_finds_the_pairs_of_the_join(spark, block_rows):
    cfg = SimilarityConfig(block_rows=block_rows, min_mean_percent=0.0)
    qualified = cohorts.qualify(att.attempts(wide_table(spark, make_rows(4, n=50)), cfg), cfg)
    joined = pairs.score_pairs(pairs.candidate_pairs(qualified, cfg, different_users=True), cfg)
    want = sorted((r.left_key, r.right_key, r.distance) for r in joined.collect())
    found = closeness.close_pairs(qualified, cfg).collect()
    assert want and sorted((r.left_source_key, r.right_source_key, r.distance) for r in found) == want
    assert all(r.widest <= cfg.max_gap for r in found)


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_bulk_matches_equal_those_of_the_join(spark, block_rows):
    cfg = SimilarityConfig(block_rows=block_rows, min_mean_percent=0.0)
    qualified = cohorts.qualify(att.attempts(wide_table(spark, make_rows(4, n=60)), cfg), cfg)
    want = sorted(map(repr, pairs.similar_pairs(qualified, cfg).collect()))
    assert want and sorted(map(repr, closeness.similar_pairs(qualified, cfg).collect())) == want


def test_main_job_sends_an_attempt_once_per_block(spark):
    run = similarity.run(wide_table(spark, make_rows(4, n=20)))
    plan = run.results._jdf.queryExecution().optimizedPlan().toString()
    assert "_shifted" not in plan and "FlatMapGroupsInArrow" in plan


def named_rows(spark, seed, n=70):
    """Made-up attempts of one cohort, most with the same 13 dimensions, some without a few or with others."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        dims = set(range(13))
        if i % 3 == 0:
            dims = dims - set(rnd.sample(range(13), rnd.randrange(4))) | set(rnd.sample(range(13, 17), rnd.randrange(3)))
        dims = sorted(dims)
        scores = [float("nan") if rnd.random() < 0.005 else round(8 + rnd.uniform(-1.2, 1.2), 1) for _ in dims]
        rows.append(("t", "x", f"k{i:03d}", f"u{i % 31}", scores, dims, len(dims)))
    kinds = "tenant_id string, test_id string, source_key string, user_id string, scores array<double>, dims array<smallint>"
    return rows, spark.createDataFrame(rows, kinds + ", n_dims int")


@pytest.mark.parametrize("block_rows", [9, 1000])
def test_pairs_by_dimension_equal_a_plain_loop(spark, block_rows):
    cfg = SimilarityConfig(block_rows=block_rows)
    rows, attempts = named_rows(spark, 3)
    want = {}
    for a, b in itertools.combinations(rows, 2):
        left, right = dict(zip(a[5], a[4])), dict(zip(b[5], b[4]))
        gaps = [abs(left[d] - right[d]) for d in a[5] if d in right]
        if a[3] != b[3] and a[5] != b[5] and len(gaps) >= cfg.min_dims and all(g <= cfg.max_gap for g in gaps):
            want[a[2], b[2]] = (len(gaps), pytest.approx(math.hypot(*gaps)))
    found = closeness.close_by_dimension(attempts, cfg).collect()
    assert want and len(found) == len(want)
    assert {(r.left_source_key, r.right_source_key): (r.shared, r.distance) for r in found} == want


def test_missed_matches_compare_in_bulk(spark):
    plan = dimensions.missed_matches(named_rows(spark, 1)[1])._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" not in plan and "FlatMapGroupsInArrow" in plan


def test_bulk_comparison_does_not_join_attempts_with_each_other(spark):
    qualified = cohorts.qualify(att.attempts(wide_table(spark, make_rows(4, n=20))))
    plan = closeness.close_pairs(qualified, carry=())._jdf.queryExecution().optimizedPlan().toString()
    assert "l_scores" not in plan and "FlatMapGroupsInArrow" in plan
