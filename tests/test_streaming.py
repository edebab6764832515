"""The streaming job equals the batch job whatever the batch split."""

import uuid

from peerscore.plans import similarity
from peerscore.session import scratch_path
from peerscore.streaming import daily_loads
from peerscore.streaming import similarity as stream_sim
from tests.helpers import rep, wide_table


def test_stream_equals_batch_over_split_files(spark):
    rows = [
        ("k1", "100000001", rep(8, 10)),
        ("k2", "100000002", rep(8, 10)),
        ("k3", "100000003", rep(8.5, 10)),
        ("k4", "100000001", rep(9, 10)),
        ("k5", "100000004", rep(8, 9)),
    ]
    full = wide_table(spark, rows)
    src = scratch_path(spark, "t-stream-src")
    # Each attempt arrives in its own file; k5 arrives last and removes the cohort.
    for i in range(len(rows)):
        wide_table(spark, rows[i : i + 1], n_cols=10).coalesce(1).write.parquet(f"{src}/p{i}")
    work = scratch_path(spark, "t-stream")
    stream_dir = f"{src}/p*"
    got = stream_sim.run_similarity_stream(spark, stream_dir, work, files_per_batch=1)
    want = similarity.run(full, materialize=False).results
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()} == set()
    partial = scratch_path(spark, "t-stream2")
    first4 = stream_sim.run_similarity_stream(spark, f"{src}/p[0-3]", partial, files_per_batch=2)
    want4 = similarity.run(wide_table(spark, rows[:4], n_cols=10), materialize=False).results
    assert {tuple(r) for r in first4.collect()} == {tuple(r) for r in want4.collect()}
    assert first4.count() == 6


def test_daily_loads_counts_each_row_once_after_restart(spark):
    src = scratch_path(spark, "t-daily-src")
    data = [("a", "t1", "2026-01-02 10:00:00.000"), ("b", "t2", "2026-01-02 11:00:00"), ("c", None, "2026-01-03 00:00:00.000"), ("d", "t1", "bad")]
    for i, row in enumerate(data):
        spark.createDataFrame([row], "row_key string, TENANTID string, ETLINSERTTIME string").write.parquet(f"{src}/f{i}")
    work = scratch_path(spark, "t-daily")
    daily_loads.run_daily_loads_stream(spark, f"{src}/f*", work, files_per_batch=1)
    got = {str(r.load_day): (r.rows, r.tenants) for r in daily_loads.run_daily_loads_stream(spark, f"{src}/f*", work).collect()}
    assert got == {"2026-01-02": (2, 2), "2026-01-03": (1, 0)}


def test_stream_restart_resumes_without_loss_or_repeats(spark):
    rows = [
        ("k1", "100000001", rep(8, 10)),
        ("k2", "100000002", rep(8, 10)),
        ("k3", "100000003", rep(8.5, 10)),
        ("k4", "100000002", rep(9, 10)),
    ]
    src = scratch_path(spark, "t-restart-src")
    work = scratch_path(spark, "t-restart")
    for i in range(2):
        wide_table(spark, rows[i : i + 1], n_cols=10).coalesce(1).write.parquet(f"{src}/p{i}")
    first = stream_sim.run_similarity_stream(spark, f"{src}/p*", work, files_per_batch=1)
    assert first.count() == 2
    for i in range(2, 4):
        wide_table(spark, rows[i : i + 1], n_cols=10).coalesce(1).write.parquet(f"{src}/p{i}")
    resumed = stream_sim.run_similarity_stream(spark, f"{src}/p*", work, files_per_batch=1)
    want = similarity.run(wide_table(spark, rows, n_cols=10), materialize=False).results
    assert {tuple(r) for r in resumed.collect()} == {tuple(r) for r in want.collect()}
    logged = spark.read.parquet(f"{work}/attempts")
    assert logged.count() == len(rows)
