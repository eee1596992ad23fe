"""Reading tables: by path and format, by name, and by date partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import table_path


def scan(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read ``path`` in ``fmt`` (parquet, json lines, ...)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_named(loaders: Mapping[str, Callable[[], DataFrame]], name: str) -> DataFrame:
    """Pick a loader by source name."""
    if name not in loaders:
        raise ValueError(f"unknown source {name!r}; known: {sorted(loaders)}")
    return loaders[name]()


def since(column: str | Column, as_of: str | date, days: int) -> Column:
    """Partition predicate: the date column is on or after ``as_of - days``."""
    c = F.col(column) if isinstance(column, str) else column
    start = date.fromisoformat(str(as_of)) - timedelta(days=days)
    return c >= F.lit(start.isoformat())


def scan_lookback(df: DataFrame, date_column: str, as_of: str | date, days: int) -> DataFrame:
    """Keep date partitions from ``as_of - days`` through ``as_of``.

    Compared as ``yyyy-MM-dd`` text, so the filter prunes string-typed
    partition folders before any file is read.
    """
    end = date.fromisoformat(str(as_of)).isoformat()
    return df.where(since(date_column, as_of, days) & (F.col(date_column) <= F.lit(end)))


def latest_partition(df: DataFrame, date_column: str, as_of: str | date) -> DataFrame:
    """Only the partition of the day before ``as_of`` (the last complete day)."""
    day = (date.fromisoformat(str(as_of)) - timedelta(days=1)).isoformat()
    return df.where(F.col(date_column) == F.lit(day))
