"""Round trips through the salt-partitioned result store (keys and labels made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerscore.operators import store as ops
from peerscore.session import settings

TS = dt.datetime(2026, 1, 1)


def rows(spark, data):
    return spark.createDataFrame([(k, s, TS) for k, s in data], "row_key string, similarity string, cell_ts timestamp")


def results(spark, data):
    return spark.createDataFrame(data, "row_key string, similarity_text string")


def test_current_results_take_newest_version(spark):
    df = spark.createDataFrame(
        [("k", "1.0%", TS), ("k", "2.0%", TS + dt.timedelta(days=1)), ("k", "2.0%", TS + dt.timedelta(days=1))],
        "row_key string, similarity string, cell_ts timestamp",
    )
    assert [(r.row_key, r.similarity) for r in ops.current_results(df).collect()] == [("k", "2.0%")]


def test_parse_keys_with_underscore_in_test(spark):
    df = rows(spark, [("019_9080517_T_1_a********_b********", "91.5%"), ("bad", "x%")])
    got = {r.row_key: r for r in ops.parse_result_keys(df).collect()}
    r = got["019_9080517_T_1_a********_b********"]
    assert (r.salt, r.tenant_id, r.test_id, r.user_id, r.other_user_id, r.similarity, r.ok) == (
        "019", "9080517", "T_1", "a********", "b********", 91.5, True,
    )
    assert got["bad"].ok is False


def test_lookup_by_shape(spark):
    current = rows(
        spark,
        [("019_9080517_T1_100000001_100000002", "90.0%"), ("019_9080517_T2_1234*****_100000002", "91.0%")],
    )
    lookups = spark.createDataFrame(
        [(1, "9080517", None, None), (2, "9080517", "T2", None), (3, "9080517", None, "1234"), (4, " 9080517", None, None)],
        "request_id bigint, tenant_id string, test_id string, user_id string",
    )
    got = {(r.request_id, r.row_key) for r in ops.lookup_results(current, lookups).collect()}
    assert got == {
        (1, "019_9080517_T1_100000001_100000002"),
        (1, "019_9080517_T2_1234*****_100000002"),
        (2, "019_9080517_T2_1234*****_100000002"),
        (3, "019_9080517_T2_1234*****_100000002"),
    }


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_answers_for_one_tenant_come_from_many_tasks(spark):
    keys = [(f"001_1_T_{u:09d}_{o:09d}", "90.0%") for u in range(20) for o in range(20) if u != o]
    current = spark.createDataFrame(keys, "row_key string, similarity string")
    lookups = spark.createDataFrame([(1, "1", None, None)], "request_id long, tenant_id string, test_id string, user_id string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = ops.lookup_results(current, lookups).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.row_key for r in found) == sorted(k for k, _ in keys)
    assert len({r.task for r in found}) > 1


def at(day):
    return TS + dt.timedelta(days=day)


def test_removal_audit_statuses(spark):
    current = rows(spark, [("161_1_T_a_b", "90.0%")])
    requests = spark.createDataFrame(
        [("161_1_T_a_b", TS), ("161_1_T_a_b", TS + dt.timedelta(days=2)), (" 161_1_T_a_b ", TS), ("zzz", TS)],
        "row_key string, requested_at timestamp",
    )
    got = {r.row_key: (r.status, r.requests, r.last_requested_at) for r in ops.removal_audit(current, requests).collect()}
    assert got == {
        "161_1_T_a_b": ("present", 2, TS + dt.timedelta(days=2)),
        " 161_1_T_a_b ": ("trim_match", 1, TS),
        "zzz": ("unknown", 1, TS),
    }


def test_asymmetric_matches_and_salt_shares(spark):
    current = rows(
        spark,
        [("161_1_T_a_b", "90.0%"), ("161_1_T_b_a", "90.0%"), ("161_1_T_1_c_d", "91.0%"), ("035_2_T_e_f", "85.0%")],
    )
    got = {(r.row_key, r.mirror_key) for r in ops.asymmetric_matches(current).collect()}
    assert got == {("161_1_T_1_c_d", "161_1_T_1_d_c"), ("035_2_T_e_f", "035_2_T_f_e")}
    shares = {r.salt: (r.rows, r.tenants, r.share) for r in ops.salt_distribution(current).collect()}
    assert shares == {"161": (3, 1, 0.75), "035": (1, 1, 0.25)}
