"""Operations on stored results, as DataFrame transformations.

The store keeps every version of a cell; the *current* store is the newest
version per key. All operations below work on current rows
(``row_key``, ``similarity`` label, ``cell_ts``) and are joins or grouped
aggregations keyed by ``row_key`` or by the parsed cohort.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.functions.columns import pad_id, parse_result_key, salt_of


def current_results(versions: DataFrame) -> DataFrame:
    """Newest version of each key; exact repeated rows collapse."""
    return versions.groupBy("row_key").agg(
        F.max_by("similarity", "cell_ts").alias("similarity"), F.max("cell_ts").alias("cell_ts")
    )


def parse_result_keys(current: DataFrame) -> DataFrame:
    """Typed fields of each stored key and label."""
    k = parse_result_key(F.col("row_key"))
    sim = F.regexp_replace("similarity", "%$", "").try_cast("double")
    ok = (k["fields"] >= 5) & k["salt"].rlike("^[0-9]{3}$") & sim.isNotNull()
    return current.select(
        "row_key",
        k["salt"].alias("salt"),
        k["tenant_id"].alias("tenant_id"),
        k["test_id"].alias("test_id"),
        k["user_id"].alias("user_id"),
        k["other_user_id"].alias("other_user_id"),
        sim.alias("similarity"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def tenant_prefix(tenant: str, cfg: SimilarityConfig = DEFAULT) -> str:
    """Key prefix ``salt_tenant_`` of one tenant's stored rows."""
    head = tenant[:6]
    number = int(head) if head.isdigit() and head.isascii() else 0
    return f"{number % cfg.salt_buckets:03d}_{tenant}_"


def without_tenant(current: DataFrame, tenant: str, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Rows of every other tenant, including those sharing the tenant's salt."""
    return current.where(~F.col("row_key").startswith(tenant_prefix(tenant, cfg)))


def lookup_salts(lookups: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """The distinct salts under which the requested tenants' matches are stored (at most ``salt_buckets``)."""
    salts = lookups.select(salt_of(F.col("tenant_id"), cfg.salt_buckets).alias("salt")).distinct()
    # True for every salt, but Spark prunes partitions only by a side that has a filter.
    return F.broadcast(salts.where(F.col("salt").rlike("^[0-9]{3}$")))


def lookup_results(current: DataFrame, lookups: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Stored matches for each request of a tenant, optionally a test and a person.

    Requests are split by which fields they give, and each shape is an
    equi-join on all the fields it gives, rather than one join on the tenant
    with a residual filter that would pair every request with a whole tenant.
    Requests that name no person may get very many matches. Their tenants' matches are
    dealt over all tasks, each of which gets the requests, so that no task answers alone
    for a large tenant.
    """
    tasks = 4 * current.sparkSession.sparkContext.defaultParallelism
    k = parse_result_key(F.col("row_key"))
    stored = current.select(
        "row_key",
        k["tenant_id"].alias("tenant_id"),
        k["test_id"].alias("test_id"),
        k["user_id"].alias("user_id"),
        k["other_user_id"].alias("other_user_id"),
        "similarity",
    )
    req = lookups.select(
        "request_id",
        "tenant_id",
        F.col("test_id").alias("want_test"),
        pad_id(F.col("user_id"), cfg.id_width).alias("want_user"),
    )
    out = None
    for has_test in (False, True):
        for has_user in (False, True):
            part = req.where(
                (F.col("want_test").isNotNull() == F.lit(has_test)) & (F.col("want_user").isNotNull() == F.lit(has_user))
            )
            keys = ["tenant_id"]
            if has_test:
                part = part.withColumnRenamed("want_test", "test_id")
                keys.append("test_id")
            if has_user:
                part = part.withColumnRenamed("want_user", "user_id")
                keys.append("user_id")
            asked, held = part.select("request_id", *keys), stored
            if not has_user:
                asked = asked.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
                held = held.withColumn("_part", F.pmod(F.xxhash64("row_key"), F.lit(tasks)).cast("int"))
                keys.append("_part")
                # The answers outgrow both sides, so small partitions aren't merged by their bytes.
                asked, held = asked.repartition(tasks, *keys), held.repartition(tasks, *keys)
            joined = asked.join(held, keys).select(
                "request_id", "row_key", "user_id", "other_user_id", "similarity"
            )
            out = joined if out is None else out.unionByName(joined)
    return out


def removal_audit(current: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested key text: present as given, present after trimming, or unknown."""
    asked = requests.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_requested_at")
    )
    keys = current.select(F.col("row_key").alias("_k"))
    exact = asked.join(keys, asked["row_key"] == keys["_k"], "left").select(
        asked["*"], F.col("_k").isNotNull().alias("_present")
    )
    trimmed = exact.withColumn("_t", F.trim("row_key"))
    tkeys = current.select(F.col("row_key").alias("_tk"))
    both = trimmed.join(tkeys, trimmed["_t"] == tkeys["_tk"], "left")
    status = F.when(F.col("_present"), "present").when(F.col("_tk").isNotNull(), "trim_match").otherwise("unknown")
    return both.select("row_key", status.alias("status"), "requests", "last_requested_at")


def mirror_key(row_key: Column) -> Column:
    """The key of the same match in the other direction; null for keys of fewer than five fields."""
    fields = F.split(row_key, "_")
    n = F.size(fields)
    swapped = F.concat(F.slice(fields, 1, n - 2), F.array(F.get(fields, n - 1), F.get(fields, n - 2)))
    return F.when(n >= 5, F.array_join(swapped, "_"))


def asymmetric_matches(current: DataFrame) -> DataFrame:
    """Stored matches whose mirrored row (user and other swapped) is missing."""
    rows = current.select("row_key", mirror_key(F.col("row_key")).alias("mirror_key"), "similarity")
    keys = current.select(F.col("row_key").alias("mirror_key"))
    found = rows.where("mirror_key is not null").join(keys, "mirror_key", "left_anti")
    return found.select("row_key", "mirror_key", "similarity")


def repair_mirrors(current: DataFrame, deleted: DataFrame) -> DataFrame:
    """Current results with every match in both directions under one label.

    A missing direction is added with the label of the other one, unless its key is
    among ``deleted`` (row_key), so that a deletion stays. Where both directions have
    labels, the later one counts, and the greater one in byte order if they are equally
    old. Repairing repaired results changes nothing. Returns row_key, similarity,
    cell_ts (of the label's origin) and repair: ``added``, ``relabelled`` or ``none``.

    Both directions of a match meet in one group of at most two rows, so this takes a
    single shuffle of the store, besides the one by key that finds deleted ones.
    """
    mirror = mirror_key(F.col("row_key"))
    row = F.struct("cell_ts", "similarity", "row_key")
    pairs = (
        current.withColumn("_mirror", mirror)
        .groupBy(F.least("row_key", F.coalesce("_mirror", "row_key")).alias("_pair"))
        .agg(F.collect_list(row).alias("_rows"), F.max(row).alias("_last"), F.max("_mirror").alias("_mirror"))
    )
    keys = F.transform("_rows", lambda r: F.struct(r["row_key"].alias("row_key"), r["similarity"].alias("old")))
    # One row under a key that isn't its own mirror lacks the other direction.
    only = F.get(keys, 0)["row_key"]
    lacks = (F.size("_rows") == 1) & F.col("_mirror").isNotNull() & (mirror_key(only) != only)
    added = F.array(F.struct(mirror_key(only).alias("row_key"), F.lit(None).cast("string").alias("old")))
    both = pairs.select("_last", F.inline(F.when(lacks, F.concat(keys, added)).otherwise(keys)))
    known = both.where("old is not null")
    new = both.where("old is null").join(deleted.select("row_key"), "row_key", "left_anti").select(*both.columns)
    repair = F.when(F.col("old").isNull(), "added").when(F.col("old") != F.col("_last.similarity"), "relabelled")
    return known.unionByName(new).select(
        "row_key", "_last.similarity", "_last.cell_ts", F.coalesce(repair, F.lit("none")).alias("repair")
    )


def salt_distribution(current: DataFrame) -> DataFrame:
    """Current keys and distinct tenants per salt, with each salt's share of all keys."""
    k = parse_result_key(F.col("row_key"))
    salt = F.substring_index("row_key", "_", 1)
    per_tenant = current.select(salt.alias("salt"), k["tenant_id"].alias("tenant")).groupBy("salt", "tenant").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_salt = per_tenant.groupBy("salt").agg(
        F.sum("rows").alias("rows"), F.count("tenant").alias("tenants")
    )
    total = per_salt.agg(F.sum("rows")).first()[0] or 0
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_salt.select("salt", F.col("rows").cast("bigint"), F.col("tenants").cast("bigint"), share.alias("share"))


def store_diff(current: DataFrame, new_results: DataFrame) -> DataFrame:
    """Key-by-key comparison of new results with the stored labels."""
    old = current.select("row_key", F.col("similarity").alias("old_similarity"))
    new = new_results.select("row_key", F.col("similarity_text").alias("new_similarity"))
    j = old.join(new, "row_key", "full_outer")
    status = (
        F.when(F.col("old_similarity").isNull() & F.col("new_similarity").isNotNull(), "new")
        .when(F.col("new_similarity").isNull(), "stale")
        .when(F.col("old_similarity") != F.col("new_similarity"), "changed")
        .otherwise("same")
    )
    return j.select("row_key", status.alias("status"), "old_similarity", "new_similarity")


def replace_cohort_results(
    current: DataFrame, new_results: DataFrame, recomputed: DataFrame, version: datetime
) -> DataFrame:
    """Stored rows of cohorts that were not recomputed, plus all new results.

    ``recomputed`` lists the (tenant_id, test_id) cohorts whose matches were
    computed again; their stale stored rows are dropped. Kept rows keep their
    ``cell_ts``; new rows get ``version``.
    """
    k = parse_result_key(F.col("row_key"))
    stored = current.select(
        "row_key", "similarity", "cell_ts", k["tenant_id"].alias("tenant_id"), k["test_id"].alias("test_id")
    )
    kept = stored.join(recomputed.select(*COHORT).distinct(), COHORT, "left_anti").select(
        "row_key", "similarity", "cell_ts"
    )
    fresh = new_results.select(
        "row_key", F.col("similarity_text").alias("similarity"), F.lit(version).cast("timestamp").alias("cell_ts")
    )
    return kept.unionByName(fresh)
