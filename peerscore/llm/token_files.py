"""Token ids as Parquet files that can be read in part.

Ids lie in a list column with a dictionary, document numbers and positions in
delta encoding. Row groups are small, and the page index lets a reader fetch the
pages of a few documents, or only their lengths, without the rest.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .small import broadcast_if_small

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2_000


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    values = ids.values.to_numpy(zero_copy_only=False).astype("<i4")
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def write_token_files(documents: DataFrame, ids: Column, path: str) -> None:
    """Write (doc_id, position, n_tokens, ids) of a list column ``ids`` over the documents in ascending order of doc_id to the folder ``path``.

    Null doc_ids come first. Documents with equal doc_ids stay separate rows, in
    the order of their texts' hashes, and may lie in several files, so that a very
    frequent doc_id doesn't fill one file. ``position`` grows along the whole table.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        documents.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", ids.alias("ids"))
        .select(
            "doc_id",
            F.monotonically_increasing_id().alias("position"),
            F.size("ids").cast("long").alias("n_tokens"),
            "ids",
        )
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#position", "false")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.row.count.limit", str(PAGE_ROWS))
        .parquet(path)
    )


def token_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each, to rows of a token table.

    Needs the columns ``position`` and ``n_tokens`` and keeps all others, so select
    what is wanted first. The high bits of ``position`` number the task that wrote
    the row. Running totals are taken within the rows of each task, then over the
    tasks, so no step sees all rows.
    """
    rows = tokens.withColumn("_part", F.shiftright("position", 33))
    totals = rows.groupBy("_part").agg(F.sum("n_tokens").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")
    within = F.sum("n_tokens").over(Window.partitionBy("_part").orderBy("position")) - F.col("n_tokens")
    return (
        rows.withColumn("_within", within)
        .join(broadcast_if_small(totals.select("_part", before.alias("_before"))), "_part")
        .withColumn("start", F.col("_within") + F.col("_before"))
        .select(*tokens.columns, "start")
    )
