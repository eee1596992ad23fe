"""Keep an intermediate table in the shared folder instead of recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage, so a lost executor costs a re-read, not a re-run
    of everything before it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
