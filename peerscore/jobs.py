"""Table-level jobs: each reads the named tables from a folder and runs one job.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``assessments.parquet``, ``score_cells.parquet``, ``match_store.parquet``,
``removal_requests.parquet``, ``match_lookups.parquet`` and
``threshold_grid.parquet``, and returns a DataFrame. Jobs that write (result
tables, the result store, stream state) do so in a new folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import attempts as att
from peerscore.functions.columns import score_columns
from peerscore.operators import closeness, cohorts, dimensions, graph, pairs, profiles, reports, results
from peerscore.operators import store as store_ops
from peerscore.plans import calibration, estimate, similarity, sweep, unblock, upkeep
from peerscore.session import cut_lineage, scratch_path
from peerscore.sources import assessments as scans
from peerscore.sources import attempt_log
from peerscore.sources import cells as cell_src
from peerscore.sources import store as store_io
from peerscore.sources.tables import load, spread
from peerscore.streaming import daily_loads, similarity as stream_sim

#: Load-time window used by the incremental jobs: the 7 days before this moment.
INCREMENTAL_DAYS = 7
INCREMENTAL_AS_OF = datetime(2026, 6, 20, 12, 34, 56, 789000)
#: Version time stamped on rows the jobs write into the store, so that a rerun
#: writes exactly the same store.
RUN_VERSION = datetime(2026, 6, 30, 0, 0, 0)
#: Moments and load-time window of the successive runs that maintain a store.
MAINTENANCE_RUNS = (datetime(2026, 4, 15), datetime(2026, 5, 15), datetime(2026, 6, 15))
MAINTENANCE_DAYS = 60
#: Tenant used by the single-tenant store jobs.
EXAMPLE_TENANT = "9080517"


def _assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "assessments")


def _parsed(spark: SparkSession, base_dir: str, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Parsed rows, materialised once so that every consumer reads the compact copy."""
    return cut_lineage(att.parse_wide(spread(_assessments(spark, base_dir)), cfg))


def _parsed_once(spark: SparkSession, base_dir: str, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Parsed rows for jobs that read them a single time."""
    return att.parse_wide(spread(_assessments(spark, base_dir)), cfg)


def _attempts(spark: SparkSession, base_dir: str, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    return att.good_attempts(_parsed(spark, base_dir, cfg))


def _attempts_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts for jobs that read them a single time."""
    return att.good_attempts(_parsed_once(spark, base_dir))


def _run(spark: SparkSession, base_dir: str, cfg: SimilarityConfig = DEFAULT) -> similarity.SimilarityRun:
    return similarity.run(_assessments(spark, base_dir), cfg)


def _current_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_ops.current_results(load(spark, base_dir, "match_store"))


# Scans -----------------------------------------------------------------------


def filter_valid_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessment rows that have a tenant."""
    return att.filter_valid_tenant(_assessments(spark, base_dir))


def scan_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named columns only (one of them absent from the table), rows holding none dropped."""
    cols = ["TENANTID", "TESTID", "D_EC_1", "D_EC_2", "D_NOT_THERE"]
    return scans.scan_columns(_assessments(spark, base_dir), cols)


def scan_key_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with ``'4' <= row_key < '8'``, pushed to the Parquet reader."""
    return scans.scan_key_range(_assessments(spark, base_dir), "4", "8")


def scan_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of tenant 9080517 with a test, filtered at the source."""
    pred = (F.col("TENANTID") == "9080517") & F.col("TESTID").isNotNull()
    return scans.scan_filtered(_assessments(spark, base_dir), pred)


def scan_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded in the 7 days before the window's end, by load-time text."""
    rows = scans.scan_incremental(_assessments(spark, base_dir), INCREMENTAL_DAYS, INCREMENTAL_AS_OF)
    return rows.select(*scans.ROW_COLUMNS)


def load_time_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per load-time format, showing how incremental reads treat them."""
    return scans.load_time_quality(_assessments(spark, base_dir))


def wide_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per populated score cell."""
    return scans.wide_to_cells(_assessments(spark, base_dir))


def latest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of each family-0 cell of the long export."""
    return cell_src.latest_cells(load(spark, base_dir, "score_cells"))


def cells_to_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide attempt row per row key of the long export."""
    return cell_src.cells_to_attempts(cell_src.latest_cells(load(spark, base_dir, "score_cells")))


# Attempts and cohorts ----------------------------------------------------------


def project_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenant, test and padded user of rows with tenant and user."""
    return att.project_identity(_assessments(spark, base_dir))


def assemble_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered score vector of each attempt."""
    return _attempts_once(spark, base_dir).select("source_key", "scores", "n_dims")


def attempt_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score count and mean of each attempt."""
    return _attempts_once(spark, base_dir).select("source_key", "n_dims", "mean_score")


def validate_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows with their reason; also quarantined to their own table.

    The quarantine is written partitioned by reason, with a table of the rows per
    reason beside it.
    """
    parsed = _parsed_once(spark, base_dir)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        F.col("source_key").alias("row_key"), "reason", "bad_column", "bad_value"
    )
    path = scratch_path(spark, "quarantine")
    rejected.write.partitionBy("reason").parquet(path)
    back = spark.read.parquet(path)
    att.reason_counts(back).write.parquet(scratch_path(spark, "quarantine-counts"))
    return back.select("row_key", "reason", "bad_column", "bad_value")


def group_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, fewest scores and scale of every cohort."""
    return cohorts.group_cohorts(_attempts_once(spark, base_dir))


def filter_cohort_dims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts of cohorts whose every attempt has at least 10 scores."""
    return cohorts.filter_cohort_dims(_attempts(spark, base_dir))


def detect_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale of each cohort kept by the dimension rule."""
    return cohorts.detect_scale(_attempts_once(spark, base_dir))


def filter_mean_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts whose mean reaches their cohort's floor."""
    return cohorts.filter_mean_floor(_attempts(spark, base_dir))


def filter_cohort_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts with at least two attempts after the mean floor."""
    return cohorts.filter_cohort_size(_attempts_once(spark, base_dir))


def eligible_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts that take part in pairing."""
    return cohorts.eligible_attempts(_attempts(spark, base_dir))


# Pairs -------------------------------------------------------------------------


def _qualified(spark: SparkSession, base_dir: str, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    return cohorts.qualify(_attempts(spark, base_dir, cfg), cfg)


def cohort_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unordered pair of eligible attempts per cohort."""
    return pairs.cohort_pairs(_qualified(spark, base_dir))


def exclude_same_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs of two different people."""
    return pairs.exclude_same_user(pairs.cohort_pairs(_qualified(spark, base_dir)))


def filter_max_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs within the gap on every dimension, with their largest gap."""
    return pairs.filter_max_gap(_qualified(spark, base_dir))


def _gap_pairs(spark: SparkSession, base_dir: str, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    return closeness.scored_pairs(_qualified(spark, base_dir, cfg), cfg)


def euclidean_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each pair that passes the gap test."""
    return _gap_pairs(spark, base_dir).select(*COHORT, "left_key", "right_key", "distance")


def similarity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarity percentage of each pair that passes the gap test."""
    return _gap_pairs(spark, base_dir).select(*COHORT, "left_key", "right_key", "distance", "similarity")


def filter_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored pairs strictly above 90 percent."""
    return pairs.keep_similar(_gap_pairs(spark, base_dir), 90.0).select(
        *COHORT, "left_key", "right_key", "similarity"
    )


def similar_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching pairs of different people, scored."""
    return _run(spark, base_dir).matches


def mirror_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each match in both directions."""
    return pairs.mirror_pairs(_run(spark, base_dir).matches)


def resolve_retakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One similarity per ordered pair of people."""
    return pairs.resolved_matches(_run(spark, base_dir).matches).select(
        *COHORT, "user_id", "other_user_id", "similarity"
    )


def _named_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible attempts whose scores know their dimension."""
    parsed = cut_lineage(att.parse_wide(spread(_assessments(spark, base_dir)), named=True))
    return cohorts.qualify(att.good_attempts(parsed))


def explain_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every match with its widest gap, and whether it compared scores of different dimensions."""
    names = score_columns(_assessments(spark, base_dir).columns, DEFAULT.dim_prefix)
    return dimensions.explain_matches(_named_attempts(spark, base_dir), names)


def missed_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who agree on the dimensions they share, but whom shifted positions keep apart."""
    return dimensions.missed_matches(_named_attempts(spark, base_dir))


def tenant_salt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage salt of every tenant."""
    return results.tenant_salt(_assessments(spark, base_dir))


def format_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved matches as stored result rows."""
    return _run(spark, base_dir).results


# The main job and its variants -------------------------------------------------


def _write_results(spark: SparkSession, res: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    (
        res.repartitionByRange("salt", "row_key")
        .sortWithinPartitions("salt", "row_key")
        .write.partitionBy("salt")
        .parquet(path)
    )
    return stream_sim.read_results(spark, path)


def _upsert_into_store(
    spark: SparkSession, base_dir: str, new: DataFrame, store_path: str, version: datetime = RUN_VERSION
) -> DataFrame:
    """Upsert ``new`` results into a store seeded from the stored versions; return the store."""
    store_io.create_store(spark, store_path, load(spark, base_dir, "match_store"))
    upkeep.upsert_results(spark, store_path, new, version)
    return upkeep.current_store(spark, store_path)


def find_similar_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job: similar people per tenant and test, upserted into the store.

    Rejected rows are quarantined with their reason and counted per reason
    (observed while parsing, no extra pass); the results are written
    partitioned by salt, then upserted by key into a store seeded with the
    stored versions. Returns the written results.
    """
    run = _run(spark, base_dir)
    run.rejected.write.partitionBy("reason").parquet(scratch_path(spark, "rejected"))
    counts = run.rejection_counts
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} bigint" for k in counts)).write.parquet(
        scratch_path(spark, "rejection-counts")
    )
    written = _write_results(spark, run.results, "results")
    _upsert_into_store(spark, base_dir, written, scratch_path(spark, "store"))
    return written


def find_similar_from_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job over the long cell export (newest family-0 cells)."""
    attempts = cell_src.cells_to_attempts(cell_src.latest_cells(load(spark, base_dir, "score_cells")))
    parsed = cut_lineage(att.parse_score_lists(attempts))
    return _write_results(spark, similarity.run_on_parsed(parsed).results, "results-from-cells")


def _results_of(assessments: DataFrame) -> DataFrame:
    return similarity.run_on_parsed(cut_lineage(att.parse_wide(spread(assessments)))).results


def incremental_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job over the last 7 days of loads only, upserted into the store."""
    window = scans.scan_incremental(_assessments(spark, base_dir), INCREMENTAL_DAYS, INCREMENTAL_AS_OF)
    written = _write_results(spark, _results_of(window), "incremental-results")
    _upsert_into_store(spark, base_dir, written, scratch_path(spark, "store"), INCREMENTAL_AS_OF)
    return written


def match_new_batch(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Match the attempts of the long cell export against everyone assessed so far.

    The assessments are batch 0 of an attempt log in ``work_dir`` (a new folder if not
    given) and the export is batch 1. Only the buckets of the cohorts that it touches are
    read back; their results are upserted into the store. Rejected rows of the export are
    set aside with their reason. Returns the results of the touched cohorts.
    """
    work = work_dir or scratch_path(spark, "new-batch")
    attempt_log.write_batch(_attempts_once(spark, base_dir), f"{work}/attempts", 0)
    cells = cell_src.latest_cells(load(spark, base_dir, "score_cells"))
    parsed = cut_lineage(att.parse_score_lists(cell_src.cells_to_attempts(cells)))
    rejected = parsed.where(F.col("reason").isNotNull())
    rejected.select("source_key", "reason", "bad_value").write.partitionBy("reason").parquet(f"{work}/rejected")
    att.reason_counts(rejected).write.parquet(f"{work}/rejection-counts")
    fresh = att.good_attempts(parsed)
    attempt_log.write_batch(fresh, f"{work}/attempts", 1, replaced_keys=parsed)
    touched = cut_lineage(fresh.select(*COHORT).distinct())
    whole = attempt_log.read_cohorts(spark, f"{work}/attempts", touched, 1)
    written = _write_results(spark, similarity.results_of_attempts(whole), "new-batch-results")
    _upsert_into_store(spark, base_dir, written, f"{work}/store")
    return written


def incremental_cross_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of the whole table whose chosen match involves a recently loaded attempt."""
    assessments = _assessments(spark, base_dir)
    run = similarity.run_on_parsed(cut_lineage(att.parse_wide(spread(assessments))))
    resolved = pairs.resolved_matches(run.matches)
    recent = scans.scan_incremental(assessments, INCREMENTAL_DAYS, INCREMENTAL_AS_OF).select(
        F.col("row_key").alias("_k")
    )
    hit_l = resolved.join(recent, resolved["left_key"] == recent["_k"], "left_semi")
    hit_r = resolved.join(recent, resolved["right_key"] == recent["_k"], "left_semi")
    hits = hit_l.unionByName(hit_r).dropDuplicates([*COHORT, "user_id", "other_user_id"])
    return results.format_results(hits)


def _arrivals(base_dir: str) -> str:
    """Glob of assessment files arriving in ``base_dir`` (the table file and any later ones)."""
    return f"{base_dir.rstrip('/')}/assessments*.parquet"


def streaming_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job kept current from a stream of attempts, with the result store."""
    store = scratch_path(spark, "store")
    store_io.create_store(spark, store, load(spark, base_dir, "match_store"))
    work = scratch_path(spark, "stream-similarity")
    return stream_sim.run_similarity_stream(spark, _arrivals(base_dir), work, store_path=store)


def streaming_daily_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded attempts per day from a stream, late rows within 30 days counted."""
    return daily_loads.run_daily_loads_stream(spark, _arrivals(base_dir), scratch_path(spark, "stream-daily"))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching pairs for each setting of the threshold grid."""
    return sweep.threshold_sweep(_attempts(spark, base_dir), load(spark, base_dir, "threshold_grid"))


def threshold_sweep_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold sweep per cohort."""
    return sweep.threshold_sweep_by_cohort(_attempts(spark, base_dir), load(spark, base_dir, "threshold_grid"))


def threshold_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match rates among retakes and among different people, for each setting of the threshold grid."""
    return calibration.threshold_calibration(_attempts(spark, base_dir), load(spark, base_dir, "threshold_grid"))


# Result store ------------------------------------------------------------------


def create_result_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the store when absent (here it exists, seeded from the stored versions) and read it."""
    path = scratch_path(spark, "store")
    store_io.create_store(spark, path, load(spark, base_dir, "match_store"))
    store_io.create_store(spark, path)
    return store_io.read_store(spark, path).select("row_key", "similarity", "cell_ts")


def compact_result_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value of each key, rewritten partitioned by salt and sorted by key."""
    path = scratch_path(spark, "compacted-store")
    store_io.write_store(_current_store(spark, base_dir), path)
    return store_io.read_store(spark, path).select("row_key", "similarity", "cell_ts")


def parse_result_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of each current stored key."""
    return store_ops.parse_result_keys(_current_store(spark, base_dir))


def upsert_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after upserting the main job's results."""
    fresh = cut_lineage(_run(spark, base_dir).results)
    merged = _upsert_into_store(spark, base_dir, fresh, scratch_path(spark, "store"))
    return merged.select("row_key", "similarity")


def maintain_result_store(
    spark: SparkSession,
    base_dir: str,
    store_path: str | None = None,
    runs: Sequence[datetime] = MAINTENANCE_RUNS,
    days: int = MAINTENANCE_DAYS,
) -> DataFrame:
    """A lasting store after successive runs: each adds its matches, then deletes keys.

    A run at a moment matches the attempts loaded in the ``days`` before it, upserts
    the results and deletes the keys whose removal was requested by then. The store
    at ``store_path`` (a new one if not given) is created from the stored versions
    if absent; otherwise the runs go on from what is there.
    """
    path = store_path or scratch_path(spark, "store")
    store_io.create_store(spark, path, _current_store(spark, base_dir))
    requests = load(spark, base_dir, "removal_requests")
    for as_of in runs:
        window = scans.scan_incremental(_assessments(spark, base_dir), days, as_of)
        upkeep.upsert_results(spark, path, cut_lineage(_results_of(window)), as_of)
        upkeep.delete_results(spark, path, requests.where(F.col("requested_at") < F.lit(as_of)))
    return upkeep.current_store(spark, path).select("row_key", "similarity")


def delete_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after deleting the requested keys."""
    path = scratch_path(spark, "store")
    store_io.create_store(spark, path, load(spark, base_dir, "match_store"))
    upkeep.delete_results(spark, path, load(spark, base_dir, "removal_requests"))
    return upkeep.current_store(spark, path).select("row_key", "similarity")


def lookup_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches for each lookup request, read from the requested tenants' salts only."""
    path = scratch_path(spark, "store")
    store_io.create_store(spark, path, load(spark, base_dir, "match_store"))
    return upkeep.lookup_results(spark, path, load(spark, base_dir, "match_lookups"))


def removal_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each requested deletion key exists, as given or after trimming."""
    return store_ops.removal_audit(_current_store(spark, base_dir), load(spark, base_dir, "removal_requests"))


def asymmetric_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches without their mirrored row."""
    return store_ops.asymmetric_matches(_current_store(spark, base_dir))


def salt_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How stored results spread over salt partitions."""
    return store_ops.salt_distribution(_current_store(spark, base_dir))


def store_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """New results compared with the stored labels, key by key."""
    return store_ops.store_diff(_current_store(spark, base_dir), _run(spark, base_dir).results)


def replace_cohort_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store with every recomputed cohort holding exactly its new matches."""
    run = _run(spark, base_dir)
    recomputed = run.attempts.select(*COHORT).distinct()
    refreshed = store_ops.replace_cohort_results(_current_store(spark, base_dir), run.results, recomputed, RUN_VERSION)
    path = scratch_path(spark, "refreshed-store")
    store_io.write_store(refreshed, path)
    return store_io.read_store(spark, path).select("row_key", "similarity")


def tenant_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches of one tenant, read through its salt partition only."""
    path = scratch_path(spark, "store")
    store_io.create_store(spark, path, load(spark, base_dir, "match_store"))
    prefix = store_ops.tenant_prefix(EXAMPLE_TENANT)
    part = store_io.read_store(spark, path).where(F.col("salt") == prefix.split("_")[0])
    return store_ops.current_results(part.where(F.col("row_key").startswith(prefix)))


def delete_tenant_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after removing one tenant; others that share its salt stay."""
    path = scratch_path(spark, "store")
    store_io.create_store(spark, path, load(spark, base_dir, "match_store"))
    kept = store_ops.without_tenant(upkeep.current_store(spark, path), EXAMPLE_TENANT)
    store_io.replace_store(path, store_io.with_salt(kept))
    return store_io.read_store(spark, path).select("row_key", "similarity")


def repair_result_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after every match was restored to both directions under one label.

    Directions that were deleted on request stay deleted.
    """
    path = scratch_path(spark, "store")
    store_io.create_store(spark, path, load(spark, base_dir, "match_store"))
    return upkeep.repair_mirrors(spark, path, load(spark, base_dir, "removal_requests"))


# Reports -----------------------------------------------------------------------


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage count of the main job per cohort."""
    run = _run(spark, base_dir)
    matches = cut_lineage(run.matches)
    return reports.cohort_summary(cohorts.cohort_facts(run.attempts), matches, pairs.resolved_matches(matches))


def cohort_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 cohorts with the most pairing work."""
    return reports.cohort_skew_report(cohorts.cohort_facts(_attempts_once(spark, base_dir)))


def match_counts_by_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows and matched people per tenant."""
    return reports.match_counts_by_tenant(_run(spark, base_dir).results)


def top_k_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's five most similar other people."""
    return reports.top_k_similar(_run(spark, base_dir).results, 5)


def mutual_best_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who are each other's best match."""
    return reports.mutual_best_matches(_run(spark, base_dir).results)


def user_match_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people each person matches."""
    return reports.user_match_degree(_run(spark, base_dir).results)


def similarity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches per one-point similarity bin and scale."""
    run = _run(spark, base_dir)
    return reports.similarity_histogram(run.matches, cohorts.cohort_facts(run.attempts))


def retake_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with more than one attempt at a test."""
    return reports.retake_history(_attempts_once(spark, base_dir))


def reloaded_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts loaded more than once under different keys."""
    return reports.reloaded_duplicates(spread(_assessments(spark, base_dir)))


def dimension_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill rate and value range of each score column per test."""
    return reports.dimension_coverage(spread(_assessments(spark, base_dir)))


def bad_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable score cells per column and text."""
    return reports.bad_score_report(spread(_assessments(spark, base_dir)))


def cohort_layout_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible attempts whose filled columns differ from their cohort's usual set."""
    parsed = cut_lineage(att.parse_wide(spread(_assessments(spark, base_dir)), layout=True))
    return reports.cohort_layout_mismatch(cohorts.qualify(att.good_attempts(parsed)))


def match_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of people linked by chains of matches."""
    return graph.match_components(_run(spark, base_dir).results)


def component_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of clusters of each size per cohort."""
    return graph.component_size_distribution(graph.match_components(_run(spark, base_dir).results))


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct people per tenant."""
    return reports.approx_distinct_users(_assessments(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and upper decile per test and score column."""
    return reports.approx_score_quantiles(spread(_assessments(spark, base_dir)))


def approx_match_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching pairs per cohort, estimated from a sample of attempts in large cohorts."""
    return estimate.estimate_match_counts(cut_lineage(_qualified(spark, base_dir)))


def score_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four typical score profiles per test, and each eligible attempt's nearest one."""
    return profiles.score_profile_clusters(_qualified(spark, base_dir), k=4)


def approx_similar_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most similar pairs, fast: the grid-blocked join, which here misses no match.

    Blocking on three leading dimensions prunes more candidates than the
    default; the gap and similarity rules are still applied to every
    candidate, so every returned row is a true match and none is missed.
    """
    cfg = DEFAULT.with_(block_dims=3)
    return pairs.similar_pairs(_qualified(spark, base_dir, cfg), cfg)


def rejection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the main job sets aside, per reason (no tenant, no user, unreadable score)."""
    parsed = _parsed_once(spark, base_dir)
    return att.reason_counts(parsed.where(F.col("reason").isNotNull()))


def unblock_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts that lose matches to a few odd attempts, with those attempts."""
    return unblock.unblock_cohorts(_attempts(spark, base_dir))


def similar_across_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike people are over all the tests that both took."""
    run = _run(spark, base_dir)
    return reports.similar_across_tests(run.results, run.qualified)


def norm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score's percentile among all who took the test; the norm table is written as well."""
    cells = reports.readable_cells(spread(_assessments(spark, base_dir)))
    path = scratch_path(spark, "norms")
    reports.norm_table(cells).write.parquet(path)
    return reports.norm_scores(cells, spark.read.parquet(path))


def dimension_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely every two dimensions of a test agree, to find those that count twice in distances."""
    return reports.dimension_correlations(spread(_assessments(spark, base_dir)))
