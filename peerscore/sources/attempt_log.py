"""A lasting log of parsed attempts, divided into buckets by cohort.

Layout: ``<path>/rows/batch=<n>/bucket=<b>/``. All attempts of a cohort have the same
bucket, a hash of tenant and test, so a job that is about some cohorts reads only
their buckets, whatever the size of the log. A batch is written in one go and can be
written again after a stop; it then replaces what it had written itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.config import COHORT

BUCKETS = 256

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_key", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("test_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("n_dims", T.IntegerType()),
        T.StructField("mean_score", T.DoubleType()),
        T.StructField("over_scale", T.BooleanType()),
        T.StructField("batch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def bucket_of_cohort() -> Column:
    """The bucket of a row with tenant_id and test_id."""
    return F.pmod(F.xxhash64(*COHORT), F.lit(BUCKETS)).cast("int")


def write_batch(attempts: DataFrame, path: str, batch: int, replaced_keys: DataFrame | None = None) -> None:
    """Log the attempts of a batch, numbered from 0 on.

    ``replaced_keys`` (source_key) lists rows that were exported anew, whether they became
    attempts or not; what earlier batches hold under these keys no longer counts.
    """
    if replaced_keys is not None:
        replaced_keys.select("source_key").distinct().write.mode("overwrite").parquet(f"{path}/replaced/batch={batch}")
    rows = attempts.select(*LOG_SCHEMA.names[:-2], bucket_of_cohort().alias("bucket"))
    # Spark joins small buckets into few tasks and splits large ones.
    even = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", *COHORT)
    even.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/rows/batch={batch}")


def read_cohorts(spark: SparkSession, path: str, cohorts: DataFrame, batch: int) -> DataFrame:
    """All attempts of the given cohorts (tenant_id, test_id) up to a batch, reading only their buckets."""
    # At most BUCKETS numbers.
    buckets = [r["bucket"] for r in cohorts.select(bucket_of_cohort().alias("bucket")).distinct().collect()]
    log = spark.read.schema(LOG_SCHEMA).option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    rows = log.where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch))
    rows = rows.join(cohorts.select(*COHORT).distinct(), COHORT, "left_semi")
    replaced = _replaced(spark, path)
    if replaced is not None:
        later = replaced.where(F.col("again") <= batch)
        same = (rows["source_key"] == later["key"]) & (rows["batch"] < later["again"])
        rows = rows.join(later, same, "left_anti")
    return rows.drop("batch", "bucket")


def _replaced(spark: SparkSession, path: str) -> DataFrame | None:
    """Keys that a later batch holds anew, with its number; None if no batch has any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/replaced")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    keys = spark.read.schema("source_key string, batch long").option("basePath", f"{path}/replaced")
    return keys.parquet(f"{path}/replaced").select(F.col("source_key").alias("key"), F.col("batch").alias("again"))
