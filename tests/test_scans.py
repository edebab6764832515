"""Scans: pushdown, unknown columns and load-time windows."""

from datetime import datetime

from pyspark.sql import functions as F

from peerscore.sources import assessments as scans


def table(spark):
    rows = [
        ("1a", "100001", "T0", "u1", "2026-06-13 00:00:00.000", "8", None),
        ("4f", "100001", "T0", "u2", "2026-06-20 12:34:56.000", None, None),
        ("7f", "100001", None, "u3", "2026-06-20 12:34:55.999", None, "9"),
        ("80", None, "T0", "u4", None, None, None),
        ("90", "100001", "T0", "u5", "2026/06/15 10:00:00", None, None),
    ]
    return spark.createDataFrame(
        rows, "row_key string, TENANTID string, TESTID string, USERID string, ETLINSERTTIME string, D_EC_1 string, D_EC_2 string"
    )


def test_incremental_window_bounds(spark):
    df = table(spark)
    got = {r.row_key for r in scans.scan_incremental(df, 7, datetime(2026, 6, 20, 12, 34, 56, 789000)).collect()}
    assert got == {"1a", "7f"}
    assert scans.scan_incremental(df, 0, datetime(2026, 6, 20)).count() == 5


def test_scan_columns_skips_unknown_and_empty_rows(spark):
    out = scans.scan_columns(table(spark), ["D_EC_1", "D_EC_2", "D_NOT_THERE"])
    assert out.columns == ["row_key", "D_EC_1", "D_EC_2"]
    assert {r.row_key for r in out.collect()} == {"1a", "7f"}


def test_key_range_is_pushed_to_parquet(spark, tmp_path):
    path = str(tmp_path / "a.parquet")
    table(spark).write.parquet(path)
    out = scans.scan_key_range(spark.read.parquet(path), "4", "8")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(row_key,4)" in plan
    assert {r.row_key for r in out.collect()} == {"4f", "7f"}


def test_load_time_classes(spark):
    got = {r["class"]: r.rows for r in scans.load_time_quality(table(spark)).collect()}
    assert got == {"millis": 3, "null": 1, "other": 1}
