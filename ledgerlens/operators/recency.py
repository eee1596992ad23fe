"""Recency: days since an entity's first and last transaction, as of a date.

Computed as one ``min``/``max`` aggregation per key (map-side combined, a
fixed-size buffer per key), never as a per-row window over an entity's whole
history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST = "diasDesdePrimeiraTransacao"
LAST = "diasDesdeUltimaTransacao"


def _present(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def recency(df: DataFrame, keys: list[str], time_col: str, as_of: str | date) -> DataFrame:
    """Per key (all key columns non-null): days from first and last date to ``as_of``."""
    day = F.lit(date.fromisoformat(str(as_of)))
    out = df.where(_present(keys)).groupBy(*keys).agg(
        F.min(F.to_date(time_col)).alias("__first"), F.max(F.to_date(time_col)).alias("__last")
    )
    return out.select(
        *keys,
        F.datediff(day, F.col("__first")).cast("int").alias(FIRST),
        F.datediff(day, F.col("__last")).cast("int").alias(LAST),
    )


def recency_by_views(df: DataFrame, views: dict[str, list[str]], time_col: str, as_of: str | date,
                     view_column: str = "visao") -> DataFrame:
    """``recency`` of several views in one aggregation.

    Each row is tagged with the views whose keys it has; key columns a view
    does not use are null in its rows.
    """
    all_keys: list[str] = []
    for keys in views.values():
        all_keys += [k for k in keys if k not in all_keys]
    tags = F.filter(F.array(*[F.when(_present(keys), F.lit(name)) for name, keys in views.items()]),
                    lambda x: x.isNotNull())
    tagged = df.select(*all_keys, time_col, F.explode(tags).alias(view_column))
    v = F.col(view_column)
    masked = tagged.select(
        v, time_col,
        *[F.when(v.isin([n for n, ks in views.items() if k in ks]), F.col(k)).alias(k) for k in all_keys],
    )
    day = F.lit(date.fromisoformat(str(as_of)))
    out = masked.groupBy(view_column, *all_keys).agg(
        F.min(F.to_date(time_col)).alias("__first"), F.max(F.to_date(time_col)).alias("__last")
    )
    return out.select(
        view_column, *all_keys,
        F.datediff(day, F.col("__first")).cast("int").alias(FIRST),
        F.datediff(day, F.col("__last")).cast("int").alias(LAST),
    )
