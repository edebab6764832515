"""Attempts loaded per day, counted from a stream with late rows allowed.

The load time is parsed from its text (``yyyy-MM-dd HH:mm:ss`` with optional
milliseconds; other texts are not counted). A 30-day watermark keeps rows up to
30 days older than the newest seen. The streaming aggregation keeps one count
per (day window, load day, tenant) in its state store and emits updated
counts each batch; the sink logs them per batch id, idempotently, and the
final view keeps each key's latest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?$"


def load_events(stream: DataFrame, tenant_col: str = "TENANTID", time_col: str = "ETLINSERTTIME") -> DataFrame:
    """Rows with a readable load time, as (ts, load_day, tenant)."""
    t = F.col(time_col)
    ts = F.try_to_timestamp(F.substring(t, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    return stream.where(t.rlike(TIME_PATTERN)).select(
        ts.alias("ts"), F.to_date(F.substring(t, 1, 10)).alias("load_day"), F.col(tenant_col).alias("tenant")
    ).where(F.col("ts").isNotNull())


def daily_counts(events: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Streaming counts per day window, load day and tenant."""
    return (
        events.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 day").alias("w"), "load_day", "tenant")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), "load_day", "tenant", "rows")
    )


def read_daily_loads(spark: SparkSession, sink_path: str) -> DataFrame:
    """Final counts per load day from the sink log: rows and distinct tenants."""
    log = spark.read.option("basePath", sink_path).parquet(sink_path)
    latest = log.groupBy("window_start", "load_day", "tenant").agg(F.max_by("rows", "batch_id").alias("rows"))
    return latest.groupBy("load_day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.countDistinct("tenant").alias("tenants")
    )


def run_daily_loads_stream(spark: SparkSession, source_path: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file under ``source_path`` (available-now) and return the day counts."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = daily_counts(load_events(reader.parquet(source_path)))
    sink = f"{work_dir}/daily"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_loads(spark, sink)
