"""Keep similarity results current while attempts arrive as a stream.

Each micro-batch (``foreachBatch``):

1. adds its attempts to the attempt log, which is divided into buckets by cohort; a
   replayed batch writes the same part of the log again;
2. finds the cohorts that received attempts, and reads them back up to this batch, from
   their buckets only (so a replay sees exactly what the first run saw);
3. computes their results anew;
4. replaces those cohorts' rows in the salt-partitioned result table and, if one is
   given, in the result store.

The stream's checkpoint records progress; a restart resumes after the last
committed batch without losing or repeating rows. The final table equals the
batch job over all rows, whatever the batch split.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.config import COHORT, DEFAULT, SimilarityConfig
from peerscore.operators import attempts as att
from peerscore.operators.results import RESULT_COLUMNS
from peerscore.plans.similarity import results_of_attempts
from peerscore.plans.upkeep import replace_cohorts
from peerscore.session import cut_lineage
from peerscore.sources import attempt_log
from peerscore.sources.store import read_store, replace_store, store_exists
from peerscore.streaming.daily_loads import load_events

#: Version time of results from batches without a readable load time.
NO_TIME = datetime(1970, 1, 1)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("test_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("other_user_id", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("similarity_text", T.StringType()),
        T.StructField("salt", T.StringType()),
    ]
)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """A written result table, in result column order."""
    return spark.read.schema(RESULT_SCHEMA).option("basePath", path).parquet(path).select(*RESULT_COLUMNS)


def _stream_results(spark: SparkSession, path: str) -> DataFrame:
    """The current results of a stream; none before its first batch."""
    if not store_exists(spark, path):
        return spark.createDataFrame([], RESULT_SCHEMA).select(*RESULT_COLUMNS)
    return read_store(spark, path, RESULT_SCHEMA).select(*RESULT_COLUMNS)


def make_batch_handler(
    spark: SparkSession, work_dir: str, cfg: SimilarityConfig = DEFAULT, store_path: str | None = None
):
    """The ``foreachBatch`` function that maintains ``<work_dir>/results`` and the store."""
    log_path = f"{work_dir}/attempts"
    results_path = f"{work_dir}/results"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(att.attempts(batch, cfg))
        attempt_log.write_batch(fresh, log_path, batch_id)
        changed = cut_lineage(fresh.select(*COHORT).distinct())
        whole = attempt_log.read_cohorts(spark, log_path, changed, batch_id)
        new = cut_lineage(results_of_attempts(whole, cfg).select(*RESULT_COLUMNS))
        kept = _stream_results(spark, results_path).join(changed, COHORT, "left_anti")
        replace_store(results_path, kept.unionByName(new))
        if store_path:
            # The newest load time of the batch, so that a replay writes the same rows.
            newest = load_events(batch, cfg.tenant_col, cfg.time_col).agg(F.max("ts")).first()[0]
            replace_cohorts(spark, store_path, new, changed, newest or NO_TIME)

    return handle


def run_similarity_stream(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    cfg: SimilarityConfig = DEFAULT,
    files_per_batch: int | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Process every file currently under ``source_path`` and return the result table.

    The result store at ``store_path``, if given, must exist; its rows of every cohort
    that received attempts are replaced.

    Uses an available-now trigger: all data present at the start is processed
    in micro-batches, then the query stops. Calling again with the same
    ``work_dir`` resumes from the checkpoint.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    query = (
        stream.writeStream.foreachBatch(make_batch_handler(spark, work_dir, cfg, store_path))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _stream_results(spark, f"{work_dir}/results")
