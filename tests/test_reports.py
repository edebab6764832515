"""Reports against plain-Python versions over small tables built here."""

from collections import Counter, defaultdict

from peerscore.operators import attempts as att
from peerscore.operators import cohorts, reports
from tests.helpers import rep, wide_table

RESULTS = [
    ("1", "T", "a", "b", 95.0), ("1", "T", "b", "a", 95.0),
    ("1", "T", "a", "c", 97.0), ("1", "T", "c", "a", 97.0),
    ("1", "T", "b", "c", 97.0), ("1", "T", "c", "b", 97.0),
    ("1", "T", "d", "e", 85.0), ("1", "T", "e", "d", 85.0),
    ("2", "T", "a", "b", 99.0), ("2", "T", "b", "a", 99.0),
]
SCHEMA = "tenant_id string, test_id string, user_id string, other_user_id string, similarity double"


def ranked():
    by = defaultdict(list)
    for t, s, u, o, sim in RESULTS:
        by[(t, s, u)].append((-sim, o))
    return {k: sorted(v) for k, v in by.items()}


def test_top_k_and_mutual_best(spark):
    df = spark.createDataFrame(RESULTS, SCHEMA)
    got = {(r.tenant_id, r.test_id, r.user_id, r.rank): r.other_user_id for r in reports.top_k_similar(df, 1).collect()}
    want = {(*k, 1): v[0][1] for k, v in ranked().items()}
    assert got == want
    best = {k: v[0][1] for k, v in ranked().items()}
    mutual = {(t, s, u, o) for (t, s, u), o in best.items() if best.get((t, s, o)) == u and u < o}
    got_m = {(r.tenant_id, r.test_id, r.user_a, r.user_b) for r in reports.mutual_best_matches(df).collect()}
    assert got_m == mutual == {("1", "T", "a", "c"), ("1", "T", "d", "e"), ("2", "T", "a", "b")}


def test_match_degree(spark):
    df = spark.createDataFrame(RESULTS, SCHEMA)
    got = {(r.tenant_id, r.user_id): (r.matches, r.max_similarity, r.min_similarity) for r in reports.user_match_degree(df).collect()}
    assert got[("1", "a")] == (2, 97.0, 95.0)
    assert got[("1", "d")] == (1, 85.0, 85.0)


def test_retakes_duplicates_and_layouts(spark):
    rows = [
        ("k1", "u1", rep(8, 10)),
        ("k2", "u1", rep(8, 10)),
        ("k3", "u1", rep(9, 10)),
        ("k4", "u2", rep(8, 10)),
        ("k5", "u3", rep(8, 10) + [None, "7"]),
    ]
    df = wide_table(spark, rows, n_cols=12)
    attempts = att.attempts(df)
    hist = {r.user_id: (r.attempts, r.first_key, r.last_key, r.distinct_vectors) for r in reports.retake_history(attempts).collect()}
    assert hist == {"u1*******": (3, "k1", "k3", 2)}
    dups = [(r.USERID, r.copies, r.kept_key, r.keys) for r in reports.reloaded_duplicates(df).collect()]
    assert dups == [("u1", 2, "k1", ["k1", "k2"])]
    qualified = cohorts.qualify(att.good_attempts(att.parse_wide(df, layout=True)))
    mism = {r.source_key: (r.missing, r.extra) for r in reports.cohort_layout_mismatch(qualified).collect()}
    assert mism == {"k5": ([], ["D_12"])}


def test_bad_scores_and_coverage(spark):
    rows = [("k1", "u1", ["8", "abc", ""]), ("k2", "u2", ["NaN", "7,5", "9"])]
    df = wide_table(spark, rows)
    bad = Counter({(r.dimension, r.value): r.cells for r in reports.bad_score_report(df).collect()})
    assert bad == Counter({("D_02", "abc"): 1, ("D_03", ""): 1, ("D_02", "7,5"): 1})
    cov = {r.dimension: (r.cells, r.readable, r.min_score, r.max_score) for r in reports.dimension_coverage(df).collect()}
    assert cov["D_01"] == (2, 1, 8.0, 8.0)
    assert cov["D_03"] == (2, 1, 9.0, 9.0)


def test_layout_of_a_table_with_many_columns(spark):
    rows = [(f"k{i}", f"u{i}", rep(8.0, 60)) for i in range(3)] + [("odd", "u9", [8.0] * 58 + [None, 8.0])]
    qualified = cohorts.qualify(att.good_attempts(att.parse_wide(wide_table(spark, rows), layout=True)))
    found = reports.cohort_layout_mismatch(qualified).collect()
    assert [(r["source_key"], r["n_dims"], r["missing"], r["extra"]) for r in found] == [("odd", 59, ["D_59"], [])]
