"""Session helpers: where jobs keep the files they write.

Jobs that persist intermediate tables, stream checkpoints or sink output put
them under the shared folder named by ``spark.checkpoint.dir``.  On a cluster
that setting must point at storage every executor can reach; only a local
session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "ledgerlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for files this library writes.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session with neither gets a fresh scratch folder, registered as the
    checkpoint folder so ``DataFrame.checkpoint`` uses it too. A cluster
    session without one is an error, since a machine-local folder is not
    visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(base)
    else:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/" + _SUBFOLDER


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores if the scan yields fewer splits.

    A table stored as a handful of large row groups scans in that many tasks,
    which would serialize the row-multiplying work that follows. Tables with
    at least as many splits as cores are returned unchanged (no shuffle).
    Use it on scan-side frames only: asking a frame that already contains a
    shuffle for its partition count runs that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
