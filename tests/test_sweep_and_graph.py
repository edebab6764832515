"""Threshold sweeps against separate runs, and clusters against union-find."""

import pytest
from pyspark.sql import functions as F

from peerscore.config import SimilarityConfig
from peerscore.operators import attempts as att
from peerscore.operators import cohorts, graph, pairs
from peerscore.plans import sweep
from tests.test_pairs import make_rows
from tests.helpers import wide_table

GRID = [(1, 0.5, 80.0, 10), (2, 1.0, 90.0, 10), (3, 2.0, 80.0, 10), (4, 2.0, 80.0, 13), (5, 3.0, 70.0, 11), (6, 0.1, 99.9, 10)]


def separate_count(spark, attempts, gap, sim, dims):
    cfg = SimilarityConfig(max_gap=gap, min_similarity=sim, min_dims=dims)
    return pairs.similar_pairs(cohorts.qualify(attempts, cfg), cfg).count()


def test_sweep_equals_separate_runs(spark):
    rows = make_rows(5, n=50, dims=12)
    attempts = att.attempts(wide_table(spark, rows))
    grid = spark.createDataFrame(GRID, "setting_id bigint, max_gap double, min_similarity double, min_dims int")
    got = {r.setting_id: r.pairs for r in sweep.threshold_sweep(attempts, grid).collect()}
    for sid, gap, sim, dims in GRID:
        assert got[sid] == separate_count(spark, attempts, gap, sim, dims), sid
    by_cohort = sweep.threshold_sweep_by_cohort(attempts, grid).groupBy("setting_id").agg(F.sum("pairs").alias("p"))
    for r in by_cohort.collect():
        assert r.p == got[r.setting_id]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(members), len(members)) for members in comps.values() for x in members}


def test_components_match_union_find(spark):
    # A chain, a star, a separate pair, and the same ids in another cohort.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y"), ("m", "n1"), ("m", "n2"), ("m", "n3"), ("e", "f")]
    rows = []
    for t in ("T0", "T1"):
        for u, o in edges if t == "T0" else edges[:2]:
            rows += [("1", t, u, o, 90.0), ("1", t, o, u, 90.0)]
    df = spark.createDataFrame(rows, "tenant_id string, test_id string, user_id string, other_user_id string, similarity double")
    got = {(r.test_id, r.user_id): (r.component_id, r.component_size) for r in graph.match_components(df).collect()}
    for t, es in (("T0", edges), ("T1", edges[:2])):
        for node, want in union_find(es).items():
            assert got[(t, node)] == want
    assert len(got) == len(union_find(edges)) + len(union_find(edges[:2]))


def test_matches_within_a_cluster_are_handled_once(spark, monkeypatch):
    people = [f"p{i:02d}" for i in range(30)]
    rows = [("1", "T", a, b) for a in people for b in people if a != b]
    df = spark.createDataFrame(rows, "tenant_id string, test_id string, user_id string, other_user_id string")
    kept, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda table: kept.append(cut(table)) or kept[-1])
    assert {(r.component_id, r.component_size) for r in graph.match_components(df).collect()} == {("p00", 30)}
    assert sum(table.count() for table in kept) <= len(rows) // 2 + 2 * len(people)
