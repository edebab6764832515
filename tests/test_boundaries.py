"""Hand-built single-cohort cases at the edges of every rule of the job.

The ids and scores are made up for the tests.
"""

import math

import pytest

from peerscore.plans import similarity
from tests.helpers import rep, wide_table

A, B, C = "100000001", "100000002", "100000003"

CASES = {
    "identical": ([("k1", A, rep(8, 10)), ("k2", B, rep(8, 10))], {(A, B): "100.0%"}),
    "gap exactly 2, a 10 is not percent": (
        [("k1", A, rep(8, 10)), ("k2", B, [10] + rep(8, 9))],
        {(A, B): "96.15384615384615%"},
    ),
    "gap over 2": ([("k1", A, rep(7.5, 10)), ("k2", B, [9.75] + rep(7.5, 9))], {}),
    "gap over 2 by rounding": ([("k1", A, rep(7.3, 10)), ("k2", B, [9.3] + rep(7.3, 9))], {}),
    "mean exactly 7": (
        [("k1", A, rep(7, 10)), ("k2", B, rep(7, 10)), ("k3", C, [6.5] + rep(7, 9))],
        {(A, B): "100.0%"},
    ),
    "one score flips the scale": (
        [("k1", A, rep(8, 10)), ("k2", B, rep(8, 10)), ("k3", C, [10.5] + rep(1, 9))],
        {},
    ),
    "percent scale": (
        [("k1", A, rep(70, 10)), ("k2", B, rep(71, 10)), ("k3", C, rep(69, 10))],
        {(A, B): "94.05165128480245%"},
    ),
    "short attempt removes the cohort": (
        [("k1", A, rep(8, 10)), ("k2", B, rep(8, 10)), ("k3", C, rep(8, 9))],
        {},
    ),
    "same person twice": ([("k1", A, rep(8, 10)), ("k2", A, rep(8, 10))], {}),
    "last retake wins, not the best": (
        [("k1", A, rep(8, 10)), ("k2", B, rep(8, 10)), ("k3", A, rep(9, 10))],
        {(A, B): "94.05165128480245%"},
    ),
    "similarity exactly 80": ([("k1", A, rep(80, 40)), ("k2", B, rep(82, 39) + [80.5])], {}),
    "similarity just over 80": (
        [("k1", A, rep(80, 40)), ("k2", B, rep(82, 39) + [80])],
        {(A, B): "80.01280717406827%"},
    ),
    "shorter vector first": ([("k1", A, rep(8, 10)), ("k2", B, rep(8, 10) + [9])], {(A, B): "100.0%"}),
    "longer vector first": ([("k1", A, rep(8, 10) + [9]), ("k2", B, rep(8, 10))], {}),
    "zero fill": ([("k1", A, rep(8, 10) + [1]), ("k2", B, rep(8, 10))], {(A, B): "98.0392156862745%"}),
    "NaN": (
        [("k1", A, rep(8, 10)), ("k2", B, rep(8, 10)), ("k3", C, ["NaN"] + rep(8, 9))],
        {(A, B): "100.0%"},
    ),
    "single attempt": ([("k1", A, rep(8, 10))], {}),
    "unreadable score drops only that attempt": (
        [("k1", A, rep(8, 10)), ("k2", B, rep(8, 10)), ("k3", C, ["abc"] + rep(8, 9))],
        {(A, B): "100.0%"},
    ),
    "trailing empty cell is absent": (
        [("k1", A, rep(8, 10) + [""]), ("k2", B, rep(8, 10))],
        {(A, B): "100.0%"},
    ),
    "empty cell before a score rejects the attempt": (
        [("k1", A, [""] + rep(8, 10)), ("k2", B, rep(8, 10)), ("k3", C, rep(8, 10))],
        {(B, C): "100.0%"},
    ),
    "padded scores and exponents read": (
        [("k1", A, [" 8.0", "8.0 ", "0.8E1"] + rep(8, 7)), ("k2", B, rep(8, 10))],
        {(A, B): "100.0%"},
    ),
}


@pytest.mark.parametrize("name", list(CASES))
def test_boundary_case(spark, name):
    attempts, expected = CASES[name]
    run = similarity.run(wide_table(spark, attempts), materialize=False)
    got = {(r.user_id, r.other_user_id): r.similarity_text for r in run.results.collect()}
    want = {}
    for (u, o), label in expected.items():
        want[(u, o)] = label
        want[(o, u)] = label
    assert got == want
    for r in run.results.collect():
        assert r.row_key == f"161_100001_T0_{r.user_id}_{r.other_user_id}"
        assert r.salt == "161"
        assert math.isclose(float(r.similarity_text[:-1]), r.similarity, rel_tol=0, abs_tol=0)


def test_missing_test_and_short_user_ids(spark):
    attempts = [("k1", "1234", rep(8, 10)), ("k2", "2000000001", rep(8, 10))]
    df = wide_table(spark, attempts, test=None)
    got = {r.row_key for r in similarity.run(df, materialize=False).results.collect()}
    assert got == {"161_100001_null_1234*****_2000000001", "161_100001_null_2000000001_1234*****"}


@pytest.mark.parametrize("tenant,salt", [("1000019", "161"), ("12345", "057"), ("acme", "000"), ("", "000")])
def test_salt_of_odd_tenants(spark, tenant, salt):
    df = wide_table(spark, [("k1", A, rep(8, 10)), ("k2", B, rep(8, 10))], tenant=tenant)
    rows = similarity.run(df, materialize=False).results.collect()
    assert {r.salt for r in rows} == {salt}
