"""Jobs over a folder of random tables, compared with the plain rules. All rows are made up."""

import datetime as dt
import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from peerscore import jobs
from peerscore.operators import pairs, reports
from peerscore.plans import estimate
from tests import plain

COLUMNS = [f"D_{i:02d}" for i in range(1, 15)]
FIELDS = ["row_key", "TENANTID", "TESTID", "USERID", "ETLINSERTTIME", *COLUMNS]
DAY = dt.datetime(2026, 6, 1)


def random_rows(seed, n, prefix):
    """Attempts in a few cohorts around common profiles, with gaps, stray cells and errors."""
    rng = random.Random(seed)
    profiles = {t: [[rng.uniform(7, 9.5) for _ in COLUMNS] for _ in range(3)] for t in range(6)}
    rows = []
    for i in range(n):
        test = rng.randrange(6)
        scale = 10 if test == 5 else 1
        profile = rng.choice(profiles[test])
        cells = [round((p + rng.uniform(-0.7, 0.7)) * scale, 1) for p in profile]
        texts = [str(c) for c in cells[:12]] + [None, None]
        if rng.random() < 0.15:
            texts[rng.randrange(12)] = None
        if rng.random() < 0.05:
            texts[rng.randrange(14)] = rng.choice(["abc", "", "NaN", " 8.5 ", "1.0E1", "12.5"])
        if test == 1 and rng.random() < 0.05:
            texts[:4] = [None] * 4
        if test == 2 and rng.random() < 0.05:
            texts[3] = "11"
        user = f"{rng.randrange(40)}" if rng.random() < 0.99 else None
        tenant = rng.choice(["9080517", "100001", None if rng.random() < 0.05 else "ab"])
        time = (DAY + dt.timedelta(hours=rng.randrange(24 * 29))).strftime("%Y-%m-%d %H:%M:%S.000")
        rows.append((f"{prefix}{i:04d}", tenant, rng.choice(["T_1", None]) if test == 0 else f"T{test}", user, time, *texts))
        if rng.random() < 0.05:
            rows.append((f"{prefix}{i:04d}x", *rows[-1][1:]))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The folder, its assessments and the second batch of attempts."""
    path = str(tmp_path_factory.mktemp("random"))
    old = random_rows(1, 420, "k")
    # Some rows of the second batch replace old ones, partly in another cohort.
    new = random_rows(2, 60, "n") + [(k, *r[1:]) for k, r in zip([f"k{i:04d}" for i in range(0, 200, 9)], random_rows(3, 40, "z"))]
    text = ", ".join(f"{f} string" for f in FIELDS)
    spark.createDataFrame(old, text).write.parquet(f"{path}/assessments.parquet")
    cells = []
    for row in new:
        for name, value in zip(FIELDS[1:], row[1:]):
            if value is not None:
                cells += [(row[0], "0", name, value, DAY), (row[0], "0", name, "1", DAY - dt.timedelta(days=1))]
                cells += [(row[0], "1", name, "2", DAY + dt.timedelta(days=1)), (row[0], "0", name, value, DAY)]
    kinds = "row_key string, family string, qualifier string, value string, cell_ts timestamp"
    spark.createDataFrame(cells, kinds).write.parquet(f"{path}/score_cells.parquet")
    stored = [("019_9080517_T2_u1*******_u2*******", "90.0%", DAY), ("161_100001_T2_u1*******_u2*******", "91.0%", DAY)]
    stored += [(plain.row_key(*k), "82.5%", DAY) for k in list(plain.results(attempts_of(old)))[:30]]
    spark.createDataFrame(stored, "row_key string, similarity string, cell_ts timestamp").write.parquet(f"{path}/match_store.parquet")
    grid = [(i * 9 + j * 3 + k, g, s, d) for i, g in enumerate([0.5, 1.0, 2.0]) for j, s in enumerate([80.0, 90.0, 95.0]) for k, d in enumerate([8, 10, 12])]
    kinds = "setting_id long, max_gap double, min_similarity double, min_dims int"
    spark.createDataFrame(grid, kinds).write.parquet(f"{path}/threshold_grid.parquet")
    removals = [(plain.row_key(*k), DAY) for k in list(plain.results(attempts_of(old)))[::7]] + [("unknown", DAY)]
    spark.createDataFrame(removals, "row_key string, requested_at timestamp").write.parquet(f"{path}/removal_requests.parquet")
    return path, old, new


def attempts_of(rows):
    parsed = [plain.attempt(dict(zip(FIELDS, r)), COLUMNS) for r in rows]
    return [a for a in parsed if not isinstance(a, str)]


def as_results(found):
    return {(plain.row_key(*k), f"{v[0]!r}%") for k, v in found.items()}


def stored(df, label="similarity_text"):
    rows = [(r["row_key"], r[label]) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_main_job_and_its_variants(spark, tables):
    path, old, new = tables
    want = plain.results(attempts_of(old))
    assert len(want) > 100
    assert stored(jobs.find_similar_people(spark, path)) == as_results(want)
    assert stored(jobs.find_similar_from_cells(spark, path)) == as_results(plain.results(attempts_of(new)))
    lo, hi = "2026-06-13 00:00:00.000", "2026-06-20 12:34:56.000"
    recent = [a for a in attempts_of(old) if lo <= a["time"] < hi]
    assert stored(jobs.incremental_similarity(spark, path)) == as_results(plain.results(recent))
    cross = {k: v for k, v in want.items() if any(lo <= a["time"] < hi for a in v[1:])}
    assert cross and stored(jobs.incremental_cross_pairs(spark, path)) == as_results(cross)


def test_new_batch_meets_everyone_assessed_before(spark, tables):
    path, old, new = tables
    again = {r[0] for r in new}
    whole = plain.results(attempts_of([r for r in old if r[0] not in again] + new))
    touched = {a["cohort"] for a in attempts_of(new)}
    want = {k: v for k, v in whole.items() if k[:2] in touched}
    assert want and stored(jobs.match_new_batch(spark, path)) == as_results(want)


def test_each_match_is_explained_by_dimension(spark, tables):
    path, old, _ = tables
    want = {}
    for left, right, _ in plain.matches(attempts_of(old)):
        gaps = [abs(g) for g in plain.gaps_by_place(left, right)]
        names, others = list(left["scores"]), list(right["scores"])
        apart = sum(i >= len(others) or others[i] != n for i, n in enumerate(names))
        named = [abs(left["scores"][n] - right["scores"][n]) for n in names if n in right["scores"]]
        named = max((g for g in named if g == g), default=None)
        want[left["key"], right["key"]] = (max(gaps), names[gaps.index(max(gaps))], apart, named)
    found = {
        (r.left_key, r.right_key): (r.widest_gap, r.widest_dimension, r.misaligned, r.named_gap)
        for r in jobs.explain_matches(spark, path).collect()
    }
    assert found == want and any(w[2] for w in want.values())


def test_missed_matches_are_those_that_shifted_cells_hide(spark, tables):
    path, old, _ = tables
    rows = attempts_of(old)
    known = {(left["key"], right["key"]) for left, right, _ in plain.matches(rows)}
    want = {}
    for group in plain.by_cohort(rows).values():
        for left, right in plain.pairs(plain.eligible(group)):
            shared = [n for n in left["scores"] if n in right["scores"]]
            score = plain.similarity([left["scores"][n] - right["scores"][n] for n in shared])
            key = left["key"], right["key"]
            if len(shared) >= 10 and left["user"] != right["user"] and score is not None and key not in known:
                want[key] = (len(shared), len(left["scores"]) - len(shared), len(right["scores"]) - len(shared), score)
    found = {(r.left_key, r.right_key): (r.shared, r.left_only, r.right_only, r.similarity) for r in jobs.missed_matches(spark, path).collect()}
    assert found.keys() == want.keys() and len(want) > 10
    assert all(f[:3] == want[k][:3] and f[3] == pytest.approx(want[k][3]) for k, f in found.items())


def test_calibration_and_sweep_count_all_pairs(spark, tables):
    path, old, _ = tables
    rows, want = attempts_of(old), {}
    for s in spark.read.parquet(f"{path}/threshold_grid.parquet").collect():
        counts = Counter()
        for group in plain.by_cohort(rows).values():
            for left, right in plain.pairs(plain.eligible(group, s.min_dims)):
                kind = "retake" if left["user"] == right["user"] else "other"
                if kind == "retake" and str(left["values"]) == str(right["values"]):
                    continue
                match = plain.similarity(plain.gaps_by_place(left, right), s.max_gap, s.min_similarity) is not None
                counts.update({kind: 1, f"{kind}_match": match})
        want[s.setting_id] = tuple(counts[k] for k in ("retake", "retake_match", "other", "other_match"))
    calibrated = jobs.threshold_calibration(spark, path)
    found = {r.setting_id: r for r in calibrated.collect()}
    assert {k: (r.retake_pairs, r.retake_matches, r.other_pairs, r.other_matches) for k, r in found.items()} == want
    assert all(r.retake_rate == r.retake_matches / r.retake_pairs for r in found.values() if r.retake_pairs)
    assert any(w[1] for w in want.values()) and any(w[3] for w in want.values())
    swept = jobs.threshold_sweep(spark, path)
    assert {r.setting_id: r.pairs for r in swept.collect()} == {k: w[3] for k, w in want.items()}
    for df in (calibrated, swept):
        assert "NestedLoop" not in df._jdf.queryExecution().executedPlan().toString()
    per_cohort = Counter()
    for r in jobs.threshold_sweep_by_cohort(spark, path).collect():
        per_cohort[r.setting_id] += r.pairs
    assert per_cohort == Counter({k: w[3] for k, w in want.items()})


def test_cohorts_are_unblocked_by_leaving_odd_attempts_out(spark, tables):
    path, old, _ = tables
    want = {}
    for cohort, group in plain.by_cohort(attempts_of(old)).items():
        short = {a["key"] for a in group if len(a["values"]) < 10}
        high = {a["key"] for a in group if a["key"] not in short and a["high"]}
        now, less, least = (len(plain.matches([a for a in group if a["key"] not in out])) for out in (set(), short, short | high))
        if less > now or least > now:
            want[cohort] = (len(group), len(short), len(high), now, less, least, sorted(short | (high if least > less else set())))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.unblock_cohorts(spark, path).collect()}
    assert found == want and any(w[3] for w in want.values()) | bool(want)


def test_people_compared_over_all_their_tests(spark, tables):
    path, old, _ = tables
    rows = attempts_of(old)
    taken, scores = defaultdict(set), defaultdict(list)
    for (tenant, test), group in plain.by_cohort(rows).items():
        for a in plain.eligible(group):
            taken[tenant, a["user"]].add(test)
    for (tenant, _, user, other), (score, *_) in plain.results(rows).items():
        if user < other:
            scores[tenant, user, other].append(score)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.similar_across_tests(spark, path).collect()}
    assert found.keys() == scores.keys()
    for (tenant, a, b), s in scores.items():
        both = len(taken[tenant, a] & taken[tenant, b])
        assert found[tenant, a, b] == (both, len(s), len(s) / both, pytest.approx(sum(s) / len(s)), min(s))


def test_norms_place_each_score_among_its_group(spark, tables):
    path, old, _ = tables
    groups, want = defaultdict(list), {}
    for row in (dict(zip(FIELDS, r)) for r in old):
        for c in COLUMNS:
            try:
                score = float(row[c])
            except (TypeError, ValueError):
                continue
            if row["TESTID"] is not None and score == score:
                groups[row["TESTID"], c].append((row["row_key"], score))
    for (_, column), scores in groups.items():
        for key, s in scores:
            rank = sum(o < s for _, o in scores) + sum(o == s for _, o in scores) / 2
            want[key, column] = (s, pytest.approx(100 * rank / len(scores)))
    found = {(r.row_key, r.dimension): (r.score, r.percentile) for r in jobs.norm_scores(spark, path).collect()}
    assert found == want


def test_dimension_correlations(spark, tables):
    path, old, _ = tables
    both = defaultdict(list)
    for row in (dict(zip(FIELDS, r)) for r in old):
        scores = {}
        for c in COLUMNS:
            try:
                scores[c] = float(row[c])
            except (TypeError, ValueError):
                continue
        scores = {c: s for c, s in scores.items() if s == s}
        if row["TESTID"] is not None:
            for a, b in itertools.combinations(scores, 2):
                both[row["TESTID"], a, b].append((scores[a], scores[b]))
    want = {}
    for key, pairs_ in both.items():
        x, y = zip(*pairs_)
        if len(x) > 1:
            varied = len(set(x)) > 1 and len(set(y)) > 1
            want[key] = (len(x), pytest.approx(statistics.correlation(x, y), abs=2e-6) if varied else None)
    found = {(r.test_id, r.dimension_a, r.dimension_b): (r.attempts, r.correlation) for r in jobs.dimension_correlations(spark, path).collect()}
    assert found == want


def test_dimensions_with_one_score_have_no_correlation(spark):
    rows = [("k1", None, "T", "1", "3"), ("k2", "t", "T", "1.0", "4"), ("k3", "t", None, "2", "5"), ("k4", "t", "U", "2", "x")]
    table = spark.createDataFrame(rows, "row_key string, TENANTID string, TESTID string, D_2 string, D_10 string")
    assert [tuple(r) for r in reports.dimension_correlations(table).collect()] == [("T", "D_10", "D_2", 2, None)]
    assert reports.dimension_correlations(table.drop("D_2")).count() == 0


def test_store_jobs(spark, tables):
    path, old, _ = tables
    before = {r["row_key"]: r["similarity"] for r in spark.read.parquet(f"{path}/match_store.parquet").collect()}
    new = dict(as_results(plain.results(attempts_of(old))))
    status = {r.row_key: r.status for r in jobs.store_diff(spark, path).collect()}
    expected = {k: "new" if k not in before else "stale" if k not in new else "same" if before[k] == new[k] else "changed" for k in before | new}
    assert status == expected
    kept = {r.row_key for r in jobs.delete_tenant_results(spark, path).collect()}
    assert kept == {k for k in before if k.split("_")[1] != jobs.EXAMPLE_TENANT}
    moment = DAY + dt.timedelta(days=20)
    window = [a for a in attempts_of(old) if a["time"] < moment.strftime("%Y-%m-%d %H:%M:%S.000")]
    removed = {r["row_key"] for r in spark.read.parquet(f"{path}/removal_requests.parquet").collect()}
    want = {k: v for k, v in (before | dict(as_results(plain.results(window)))).items() if k not in removed}
    assert stored(jobs.maintain_result_store(spark, path, runs=[moment]), "similarity") == set(want.items())


def test_reports(spark, tables):
    path, old, _ = tables
    rows = attempts_of(old)
    found, matched = plain.results(rows), Counter(left["cohort"] for left, _, _ in plain.matches(rows))
    summary = {(r.tenant_id, r.test_id): r for r in jobs.cohort_summary(spark, path).collect()}
    groups = plain.by_cohort(rows)
    assert summary.keys() == groups.keys()
    for cohort, group in groups.items():
        r, n = summary[cohort], len(plain.eligible(group))
        assert (r.attempts, r.eligible, r.candidate_pairs, r.matches) == (len(group), n, n * (n - 1) // 2, matched[cohort])
        assert r.result_rows == sum(k[:2] == cohort for k in found)
    work = [(r.tenant_id, r.test_id, r.eligible) for r in jobs.cohort_skew_report(spark, path).orderBy("rank").collect()]
    sizes = [(*c, len(plain.eligible(g))) for c, g in groups.items() if plain.eligible(g)]
    assert work == sorted(sizes, key=lambda w: (-w[2], w[0], w[1]))[:20]
    tenants = {r.tenant_id: (r.result_rows, r.people, r.tests) for r in jobs.match_counts_by_tenant(spark, path).collect()}
    assert tenants == {
        t: (sum(k[0] == t for k in found), len({k[2] for k in found if k[0] == t}), len({k[1] for k in found if k[0] == t}))
        for t in {k[0] for k in found}
    }
    bins = Counter((r.is_percent, r.bin) for r in jobs.similarity_histogram(spark, path).collect() for _ in range(r.pairs))
    percent = {c: any(a["high"] for a in g) for c, g in groups.items()}
    assert bins == Counter((percent[left["cohort"]], int(s)) for left, _, s in plain.matches(rows))
    parsed = Counter(p for p in (plain.attempt(dict(zip(FIELDS, r)), COLUMNS) for r in old) if isinstance(p, str))
    assert {r.reason: r.rows for r in jobs.rejection_counts(spark, path).collect()} == parsed


def test_estimates(spark, tables):
    path, old, _ = tables
    people, values = defaultdict(set), defaultdict(list)
    for row in (dict(zip(FIELDS, r)) for r in old):
        people[row["TENANTID"]].add(row["USERID"])
    for r in jobs.approx_distinct_users(spark, path).collect():
        assert r.people_estimate == pytest.approx(len(people[r.tenant_id] - {None}), rel=0.05)
    for r in jobs.norm_scores(spark, path).collect():
        values[r.test_id, r.dimension].append(r.score)
    for r in jobs.approx_score_quantiles(spark, path).collect():
        scores = sorted(values[r.test_id, r.dimension])
        assert r.cells == len(scores) and r.p50 in scores and sum(s <= r.p50 for s in scores) >= len(scores) / 2
    counts = Counter(left["cohort"] for left, _, _ in plain.matches(attempts_of(old)))
    for r in jobs.approx_match_count(spark, path).collect():
        exact = counts[r.tenant_id, r.test_id]
        assert abs(r.estimated_pairs - exact) <= max(10, exact / 10)


def test_cells_and_filtered_scan(spark, tables):
    path, old, new = tables
    rows = [dict(zip(FIELDS, r)) for r in old]
    assert {tuple(r) for r in jobs.wide_to_cells(spark, path).collect()} == {
        (r["row_key"], c, r[c]) for r in rows for c in COLUMNS if r[c] is not None
    }
    assert {r.row_key for r in jobs.scan_filtered(spark, path).collect()} == {
        r["row_key"] for r in rows if r["TENANTID"] == jobs.EXAMPLE_TENANT and r["TESTID"] is not None
    }
    again = [dict(zip(FIELDS, r)) for r in new]
    latest = {(r.row_key, r.qualifier): r.value for r in jobs.latest_cells(spark, path).collect()}
    assert latest == {(r["row_key"], f): r[f] for r in again for f in FIELDS[1:] if r[f] is not None}
    wide = {r.row_key: (r.TENANTID, r.USERID, r.scores) for r in jobs.cells_to_attempts(spark, path).collect()}
    assert wide == {r["row_key"]: (r["TENANTID"], r["USERID"], [r[c] for c in COLUMNS if r[c] is not None]) for r in again}


def test_sampled_counts_stay_near_the_true_ones(spark):
    rng = random.Random(9)
    rows = [(f"k{i:04d}", "a", "dense", f"u{i}", [rng.uniform(8, 9.2) for _ in range(10)]) for i in range(1500)]
    rows += [(f"s{i:04d}", "a", "sparse", f"u{i}", [rng.uniform(0, 60) for _ in range(10)]) for i in range(1200)]
    rows += [(f"s{i:04d}b", "a", "sparse", f"v{i}", rows[1500 + i][4]) for i in range(7)]
    table = spark.createDataFrame(rows, "source_key string, tenant_id string, test_id string, user_id string, scores array<double>")
    sizes = {"dense": 1500, "sparse": 1207}
    qualified = table.withColumn("cohort_eligible", F.when(F.col("test_id") == "dense", 1500).otherwise(1207))
    found = {r.test_id: r for r in estimate.estimate_match_counts(qualified, sample=900).collect()}
    exact = Counter(r.test_id for r in pairs.similar_pairs(qualified).select("test_id").collect())
    assert {t: r.eligible for t, r in found.items()} == sizes
    assert exact["dense"] > 1000 and found["dense"].estimated_pairs != exact["dense"]
    assert found["dense"].estimated_pairs == pytest.approx(exact["dense"], rel=0.1)
    assert found["sparse"].estimated_pairs == exact["sparse"] == 7
