"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A materialised table needs neither the shuffle files behind it nor, where Python
# tasks make it, batches of thousands of long texts in memory.
_WHILE_MATERIALISING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local session without one gets a fresh temporary folder; a cluster session
    without a shared folder is an error, because machine-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="peerscore-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/peerscore/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block; the ones before it come back."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before overwriting a location the plan reads from, between rounds of
    iterative jobs, and for intermediate tables read by several consumers.
    A reliable checkpoint survives executor loss. Shuffle files of this run are
    removed when it ends; ``df`` itself stays usable, as a plan of its own runs here.
    ``name`` labels the stage for readers of the code.
    """
    checkpoint_root(df.sparkSession)
    with settings(df.sparkSession, _WHILE_MATERIALISING):
        return df.select("*").checkpoint(eager=True)
