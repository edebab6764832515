"""Reports over attempts, cohorts and matches.

All are grouped aggregations (pre-combined on the map side) or per-group
windows over already-aggregated rows; none collects a cohort in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.functions.columns import salt_of, score_columns


def cohort_summary(facts: DataFrame, matches: DataFrame, results: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Every stage count of the job per cohort, to explain why it yields few or many matches."""
    m = matches.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("matches"))
    r = results.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("result_rows"))
    eligible = F.col("eligible").cast("bigint")
    return (
        facts.join(m, COHORT, "left")
        .join(r, COHORT, "left")
        .select(
            *COHORT,
            F.col("attempts").cast("bigint"),
            "min_dims",
            (F.col("min_dims") < cfg.min_dims).alias("removed"),
            "is_percent",
            eligible.alias("eligible"),
            (eligible * (eligible - 1) / 2).cast("bigint").alias("candidate_pairs"),
            F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
            F.coalesce("result_rows", F.lit(0)).cast("bigint").alias("result_rows"),
        )
    )


def cohort_skew_report(facts: DataFrame, top: int = 20) -> DataFrame:
    """The cohorts with the most candidate pairs, with their share of all pairing work."""
    work = facts.where(F.col("eligible") >= 2).select(
        *COHORT,
        F.col("eligible").cast("bigint").alias("eligible"),
        (F.col("eligible") * (F.col("eligible") - 1) / 2).cast("bigint").alias("candidate_pairs"),
    )
    total = work.agg(F.sum("candidate_pairs")).first()[0] or 0
    leaders = work.orderBy(F.desc("candidate_pairs"), "tenant_id", "test_id").limit(top)
    order = Window.orderBy(F.desc("candidate_pairs"), "tenant_id", "test_id")
    return leaders.select(
        F.row_number().over(order).alias("rank"),
        *COHORT,
        "eligible",
        "candidate_pairs",
        (F.col("candidate_pairs") / F.lit(float(total))).alias("share") if total else F.lit(None).cast("double").alias("share"),
    )


def match_counts_by_tenant(results: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Result rows, matched people, tests and mean similarity per tenant."""
    return results.groupBy("tenant_id").agg(
        F.first(salt_of(F.col("tenant_id"), cfg.salt_buckets)).alias("salt"),
        F.count(F.lit(1)).alias("result_rows"),
        F.countDistinct("user_id").alias("people"),
        F.countDistinct("test_id").alias("tests"),
        F.avg("similarity").alias("mean_similarity"),
    )


def _ranked(results: DataFrame) -> DataFrame:
    w = Window.partitionBy(*COHORT, "user_id").orderBy(F.desc("similarity"), "other_user_id")
    return results.select(*COHORT, "user_id", "other_user_id", "similarity", F.row_number().over(w).alias("rank"))


def top_k_similar(results: DataFrame, k: int = 5) -> DataFrame:
    """Each person's ``k`` most similar other people (ties by other id).

    The rank filter lets Spark keep only the top ``k`` per person before the
    window's shuffle (window group limit), so a person with many matches
    costs no more than ``k`` rows per partition.
    """
    return _ranked(results).where(F.col("rank") <= k).select(
        *COHORT, "user_id", "rank", "other_user_id", "similarity"
    )


def mutual_best_matches(results: DataFrame) -> DataFrame:
    """Pairs of people who are each other's single best match in a cohort."""
    best = _ranked(results).where(F.col("rank") == 1).select(*COHORT, "user_id", "other_user_id", "similarity")
    back = best.select(
        *COHORT, F.col("other_user_id").alias("user_id"), F.col("user_id").alias("other_user_id")
    )
    return (
        best.join(back, [*COHORT, "user_id", "other_user_id"], "left_semi")
        .where(F.col("user_id") < F.col("other_user_id"))
        .select(*COHORT, F.col("user_id").alias("user_a"), F.col("other_user_id").alias("user_b"), "similarity")
    )


def user_match_degree(results: DataFrame) -> DataFrame:
    """How many other people each person matches, with the similarity range."""
    return results.groupBy(*COHORT, "user_id").agg(
        F.countDistinct("other_user_id").alias("matches"),
        F.max("similarity").alias("max_similarity"),
        F.min("similarity").alias("min_similarity"),
    )


def similarity_histogram(matches: DataFrame, facts: DataFrame) -> DataFrame:
    """Undirected matches per one-point similarity bin and scale."""
    scale = facts.select(*COHORT, "is_percent")
    return (
        matches.join(scale, COHORT)
        .groupBy("is_percent", F.floor("similarity").cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def retake_history(attempts: DataFrame) -> DataFrame:
    """People with more than one attempt at the same test for the same tenant."""
    return (
        attempts.groupBy(*COHORT, "user_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("source_key").alias("first_key"),
            F.max("source_key").alias("last_key"),
            F.countDistinct("scores").alias("distinct_vectors"),
        )
        .where(F.col("attempts") >= 2)
    )


def reloaded_duplicates(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Rows loaded more than once: same tenant, test, person and identical raw scores.

    The raw score texts form one array key; nulls compare equal in grouping.
    The kept key is the earliest load time (nulls last), ties by smallest key.
    """
    cols = score_columns(df.columns, cfg.dim_prefix)
    cells = "array(" + ", ".join(f"`{c}`" for c in cols) + ")" if cols else "array()"
    keyed = df.selectExpr(
        f"`{cfg.tenant_col}` AS TENANTID",
        f"`{cfg.test_col}` AS TESTID",
        f"`{cfg.user_col}` AS USERID",
        f"{cells} AS _cells",
        f"`{cfg.key_col}` AS row_key",
        f"`{cfg.time_col}` AS _t",
    )
    return (
        keyed.groupBy("TENANTID", "TESTID", "USERID", "_cells")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct(F.col("_t").isNull(), "_t", "row_key")).alias("_first"),
            F.array_sort(F.collect_list("row_key")).alias("keys"),
        )
        .where(F.col("copies") >= 2)
        .select("TENANTID", "TESTID", "USERID", "copies", F.col("_first.row_key").alias("kept_key"), "keys")
    )


def _cells(df: DataFrame, cfg: SimilarityConfig) -> DataFrame:
    cols = score_columns(df.columns, cfg.dim_prefix)
    return (
        df.select(cfg.key_col, cfg.tenant_col, cfg.test_col, *cols)
        .unpivot([cfg.key_col, cfg.tenant_col, cfg.test_col], cols, "dimension", "value")
        .where(F.col("value").isNotNull())
        .withColumn("score", F.trim("value").try_cast("double"))
    )


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def dimension_coverage(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Per test and score column: filled cells, readable ones and their range and mean."""
    cells = _cells(df.where(F.col(cfg.test_col).isNotNull()), cfg)
    readable = F.when(_finite(F.col("score")), F.col("score"))
    return cells.groupBy(F.col(cfg.test_col).alias("test_id"), "dimension").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(readable).alias("readable"),
        F.min(readable).alias("min_score"),
        F.max(readable).alias("max_score"),
        F.avg(readable).alias("mean_score"),
    )


def bad_score_report(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Unreadable score cells per column and raw text (empty text counts here)."""
    cells = _cells(df, cfg)
    return (
        cells.where(F.col("score").isNull())
        .groupBy("dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(F.col(cfg.tenant_col).isNotNull()).alias("attempts_with_tenant"),
        )
    )


def cohort_layout_mismatch(qualified: DataFrame) -> DataFrame:
    """Eligible attempts whose filled columns (``layout``) differ from their cohort's most common set."""
    with_layout = qualified.select("source_key", *COHORT, "n_dims", "layout")
    counts = with_layout.groupBy(*COHORT, "layout").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*COHORT).orderBy(F.desc("n"), "layout")
    common = counts.select(*COHORT, F.col("layout").alias("cohort_layout"), F.row_number().over(w).alias("r")).where(
        "r = 1"
    )
    return (
        with_layout.join(common, COHORT)
        .where(F.col("layout") != F.col("cohort_layout"))
        .select(
            "source_key",
            *COHORT,
            "n_dims",
            F.array_except("cohort_layout", "layout").alias("missing"),
            F.array_except("layout", "cohort_layout").alias("extra"),
        )
    )


def approx_distinct_users(df: DataFrame, cfg: SimilarityConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per tenant (HyperLogLog++, relative error ``rsd``)."""
    return (
        df.where(F.col(cfg.tenant_col).isNotNull())
        .groupBy(F.col(cfg.tenant_col).alias("tenant_id"))
        .agg(F.approx_count_distinct(cfg.user_col, rsd).alias("people_estimate"))
    )


def approx_score_quantiles(df: DataFrame, cfg: SimilarityConfig = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Estimated median and upper decile of each test's readable scores per column."""
    cells = _cells(df.where(F.col(cfg.test_col).isNotNull()), cfg).where(_finite(F.col("score")))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        cells.groupBy(F.col(cfg.test_col).alias("test_id"), "dimension")
        .agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"))
        .select("test_id", "dimension", "cells", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def similar_across_tests(results: DataFrame, eligible: DataFrame) -> DataFrame:
    """Pairs of people of one tenant who match in some test, over all tests that both took.

    ``results`` are the job's result rows and ``eligible`` the attempts that took part.
    """
    matched = (
        results.where("user_id < other_user_id")
        .groupBy("tenant_id", F.col("user_id").alias("user_a"), F.col("other_user_id").alias("user_b"))
        .agg(
            F.count(F.lit(1)).alias("matched_tests"),
            F.avg("similarity").alias("mean_similarity"),
            F.min("similarity").alias("min_similarity"),
        )
    )
    taken = eligible.groupBy("tenant_id", "user_id").agg(F.collect_set("test_id").alias("tests"))
    for side in ("a", "b"):
        matched = matched.join(taken.withColumnsRenamed({"user_id": f"user_{side}", "tests": f"tests_{side}"}), ["tenant_id", f"user_{side}"])
    compared = F.size(F.array_intersect("tests_a", "tests_b")).cast("bigint")
    return matched.select(
        "tenant_id",
        "user_a",
        "user_b",
        compared.alias("compared_tests"),
        "matched_tests",
        (F.col("matched_tests") / compared).alias("share"),
        "mean_similarity",
        "min_similarity",
    )


def readable_cells(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """row_key, test_id, dimension and score of every cell with a finite number, of rows with a test."""
    cells = _cells(df.where(F.col(cfg.test_col).isNotNull()), cfg).where(_finite(F.col("score")))
    return cells.select(F.col(cfg.key_col).alias("row_key"), F.col(cfg.test_col).alias("test_id"), "dimension", "score")


def norm_table(cells: DataFrame) -> DataFrame:
    """Percentile of each distinct score of a test's dimension, among all who took the test.

    A percentile is the share of lower scores plus half the share of equal ones. Scores
    are counted first, so the windows run over distinct scores, not over people.
    """
    group = Window.partitionBy("test_id", "dimension")
    counts = cells.groupBy("test_id", "dimension", "score").agg(F.count(F.lit(1)).alias("n"))
    lower = F.sum("n").over(group.orderBy("score")) - F.col("n")
    percentile = F.lit(100.0) * (lower + F.col("n") / 2) / F.sum("n").over(group)
    return counts.select("test_id", "dimension", "score", percentile.alias("percentile"))


def norm_scores(cells: DataFrame, norms: DataFrame) -> DataFrame:
    """Every score with its percentile in a norm table."""
    return cells.join(norms, ["test_id", "dimension", "score"]).select(
        "row_key", "test_id", "dimension", "score", "percentile"
    )


def dimension_correlations(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Pearson's correlation of every two dimensions of a test, over the rows with scores on both.

    Pairs are made within a row and summed up before the shuffle, so a frequent test
    costs no more than others there. The correlation is null where a dimension has only
    one distinct score, and pairs that fewer than two rows have are left out.
    """
    cols = score_columns(df.columns, cfg.dim_prefix)
    if len(cols) < 2:
        kinds = "test_id string, dimension_a string, dimension_b string, attempts bigint, correlation double"
        return df.sparkSession.createDataFrame([], kinds)
    scores = [F.struct(F.lit(c).alias("name"), F.trim(F.col(f"`{c}`")).try_cast("double").alias("score")) for c in cols]
    filled = df.where(F.col(cfg.test_col).isNotNull()).select(
        F.col(cfg.test_col).alias("test_id"), F.filter(F.array(*scores), lambda s: _finite(s["score"])).alias("scores")
    )
    pairs = filled.select("test_id", "scores", F.posexplode("scores").alias("at", "a")).select(
        "test_id", "a", F.explode(F.slice("scores", F.col("at") + 2, F.size("scores"))).alias("b")
    )
    a, b = F.col("a.score"), F.col("b.score")
    varied = (F.min(a) != F.max(a)) & (F.min(b) != F.max(b))
    # corr() fails on dimensions that don't vary.
    found = F.try_divide(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a)), F.stddev_pop(b))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))
    return (
        pairs.groupBy("test_id", F.col("a.name").alias("dimension_a"), F.col("b.name").alias("dimension_b"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.when(varied, F.round(within, 6)).alias("correlation"))
        .where("attempts > 1")
    )
