"""Jobs over a small folder of tables with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from peerscore import jobs
from peerscore.operators import profiles
from peerscore.plans import sweep
from tests.helpers import rep, wide_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [("k1", "u1", rep(8, 10)), ("k2", "u2", rep(8.5, 10)), ("k3", "u1", rep(9, 10)), ("k4", "u4", rep(3, 10))]
    full = wide_table(spark, rows)
    short = wide_table(spark, [("s1", "u1", rep(8, 9)), ("s2", "u2", rep(8, 10))], n_cols=10, test="T1")
    bad = wide_table(spark, [("b1", None, rep(8, 10)), ("b2", "u2", ["x", *rep(8, 9)])], test="T2")
    nobody = wide_table(spark, [("n1", "u1", rep(8, 10))], tenant=None)
    full.union(short).union(bad).union(nobody).write.parquet(f"{path}/assessments.parquet")
    return str(path)


def column(df, name):
    return sorted(r[name] for r in df.select(name).collect())


def test_tenant_and_identity(spark, folder):
    assert jobs.filter_valid_tenant(spark, folder).count() == 8
    assert jobs.project_identity(spark, folder).count() == 7


def test_rejected_rows(spark, folder):
    found = jobs.validate_assessments(spark, folder)
    assert column(found, "row_key") == ["b1", "b2", "n1"]


def test_cohort_rules(spark, folder):
    assert jobs.group_cohorts(spark, folder).count() == 2
    assert jobs.filter_cohort_dims(spark, folder).count() == 4
    assert jobs.detect_scale(spark, folder).count() == 1
    assert jobs.filter_mean_floor(spark, folder).count() == 3
    assert jobs.filter_cohort_size(spark, folder).count() == 1


def test_pair_rules(spark, folder):
    assert jobs.cohort_pairs(spark, folder).count() == 3
    assert jobs.exclude_same_user(spark, folder).count() == 2
    assert jobs.filter_max_gap(spark, folder).count() == 2
    assert jobs.mirror_pairs(spark, folder).count() == 4


def test_profiles_find_obvious_groups(spark):
    rows = [(f"{g}-{i}", "t", "x", [g * 20.0 + i * 0.1] * 5) for g in range(4) for i in range(9)]
    rows[0] = (*rows[0][:3], [float("nan"), 0.0, 0.0, 0.0, 0.0])
    table = spark.createDataFrame(rows, "source_key string, tenant_id string, test_id string, scores array<double>")
    found = profiles.score_profile_clusters(table).collect()
    assert len(found) == len(rows)
    sizes = {r["profile_id"]: r["profile_size"] for r in found}
    assert sum(sizes.values()) == len(rows)
    # A missing score neither adds to the distance nor pulls the profile.
    near = next(r for r in found if r["source_key"] == rows[0][0])
    assert near["profile_id"] == next(r["profile_id"] for r in found if r["source_key"] == "0-1")


def test_sweep_takes_any_number_of_settings(spark, folder):
    grid = spark.range(10_001).select(
        F.col("id").alias("setting_id"),
        (F.col("id") % 101 / 50).alias("max_gap"),
        F.lit(80.0).alias("min_similarity"),
        F.lit(10).alias("min_dims"),
    )
    attempts = jobs._attempts(spark, folder)
    found = {r["setting_id"]: r["pairs"] for r in sweep.threshold_sweep(attempts, grid).collect()}
    assert len(found) == 10_001 and found[0] == 0 and found[25] == 2
