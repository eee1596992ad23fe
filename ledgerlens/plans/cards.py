"""Card transactions: snapshot cleaning and the per-view feature cubes.

Every card job starts from the same eligible rows: raw transactions with a
client and an accepted status, ``destino`` renamed to ``estabelecimento``,
and a segment label from the ``product_segments`` lookup (exact match, else
``erro``). Repeated rows count each time.

The feature jobs add the transaction time as wall-clock ``timestamp_ntz``
and keep only the dates the widest window needs. That bound is pushed into
the Parquet scan as a text range on ``data_transacao`` (ISO text sorts like
its date), so a year of features never reads older row groups.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import parse_metrics
from ledgerlens.functions.slices import Dimension, dimension_from_contract, widest_days
from ledgerlens.functions.timeparse import wall_clock
from ledgerlens.operators import rules
from ledgerlens.operators.cube import View, feature_cube, multi_view_cube
from ledgerlens.plans import contracts as C
from ledgerlens.session import spread
from ledgerlens.sources.tables import read_table

AS_OF = "2024-07-01"


def label_segments(df: DataFrame, segments: DataFrame, *, key: str = "produto_origem",
                   value: str = "subproduto", otherwise: str = C.UNMAPPED_SEGMENT) -> DataFrame:
    """Add the segment of each row's product, matched exactly, or ``otherwise``.

    The lookup may have any size; Spark broadcasts it while it is small. Of
    several segments of one product the first in order is taken.
    """
    lookup = segments.groupBy(F.col(key).alias("__k")).agg(F.min(value).alias("__v"))
    out = df.join(lookup, F.col(key) == F.col("__k"), "left")
    return out.withColumn(value, F.coalesce(F.col("__v"), F.lit(otherwise))).drop("__k", "__v")


def read_card_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "card_txn_raw"), read_table(spark, tables_dir, "product_segments")


def clean_rows(raw: DataFrame, contract: dict, extra: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Sanitize and transform by the contract (no write, no column selection)."""
    rules.check_columns(raw, contract)
    df = rules.sanitize(raw, contract.get("sanitization") or {})
    df = rules.transform(df, contract.get("transformations") or {})
    if contract.get("extra_transformations") and extra is not None:
        df = df.transform(extra)
    return df


def snapshot_rows(raw: DataFrame, segments: DataFrame, contract: dict | None = None,
                  extra: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The card snapshot as a DataFrame: cleaned rows, date key, kept columns."""
    contract = contract or C.snapshot_contract()
    df = rules.date_partition_key(label_segments(clean_rows(raw, contract, extra), segments))
    keep = (contract.get("writing") or {}).get("columns_to_keep")
    return df.select(*keep) if keep else df


def eligible_rows(raw: DataFrame, segments: DataFrame) -> DataFrame:
    """Eligible card rows with every raw column, ``estabelecimento`` for ``destino``."""
    return label_segments(clean_rows(raw, C.snapshot_contract()), segments)


def with_time(df: DataFrame, column: str = "data_transacao", out: str = "t") -> DataFrame:
    return df.withColumn(out, wall_clock(column))


def date_bounds(as_of: str | date, days: int) -> tuple[date, date]:
    end = date.fromisoformat(str(as_of))
    return end - timedelta(days=days), end


def within_days(df: DataFrame, as_of: str | date, days: int, text_col: str = "data_transacao",
                time_col: str = "t") -> DataFrame:
    """Rows whose date is from ``as_of - days`` through ``as_of``.

    The first predicate compares the ISO text and reaches the Parquet scan as
    a pushed filter; the second is the exact test on the parsed time.
    """
    start, end = date_bounds(as_of, days)
    text = F.col(text_col)
    day = F.to_date(F.col(time_col))
    return df.where(
        (text >= F.lit(start.isoformat())) & (text < F.lit((end + timedelta(days=1)).isoformat()))
        & day.between(F.lit(start), F.lit(end))
    )


def feature_rows(raw: DataFrame, segments: DataFrame, as_of: str | date | None = AS_OF,
                 lookback_days: int | None = max(C.WINDOW_DAYS)) -> DataFrame:
    """Eligible rows with ``data_transacao`` as wall-clock ``timestamp_ntz``.

    With ``as_of`` and ``lookback_days``, only dates from ``as_of -
    lookback_days`` through ``as_of`` are kept (and scanned).
    """
    df = with_time(eligible_rows(raw, segments))
    if as_of is not None and lookback_days is not None:
        df = within_days(df, as_of, lookback_days)
    return spread(df.select(
        "client_id", "estabelecimento", "subproduto", "valor", F.col("t").alias("data_transacao")
    ))


def views_from_contract(contract: dict, as_of: str | date | Column) -> list[View]:
    views = []
    for name, spec in contract["aggregations"].items():
        dims = tuple(
            dimension_from_contract(dname, members, as_of)
            for dname, members in spec["general"]["dimensions"].items()
        )
        views.append(View(name, tuple(spec["grouped_by"]), dims))
    return views


def view_metrics(contract: dict, view: str):
    return parse_metrics(contract["aggregations"][view]["general"]["metrics"])


def lookback_of(views: list[View]) -> int | None:
    """Widest trailing window over all views (the scan's look-back)."""
    widest = []
    for v in views:
        for d in v.dimensions:
            w = widest_days(d)
            if w is not None:
                widest.append(w)
    return max(widest) if widest else None


def view_cube(rows: DataFrame, contract: dict, view: str, as_of: str | date, *, exact: bool = True) -> DataFrame:
    """The feature cube of one view of an aggregation contract."""
    (v,) = [x for x in views_from_contract(contract, as_of) if x.name == view]
    return feature_cube(rows, list(v.keys), list(v.dimensions), view_metrics(contract, view), exact=exact)


def all_views_cube(rows: DataFrame, contract: dict, as_of: str | date, *, exact: bool = True) -> DataFrame:
    """Every view of an aggregation contract from one scan and one shuffle."""
    views = views_from_contract(contract, as_of)
    first = next(iter(contract["aggregations"]))
    return multi_view_cube(rows, views, view_metrics(contract, first), exact=exact)


def customer_dimensions(as_of: str | date, periods: list[str] | None = None,
                        windows: list[int] | None = None) -> list[Dimension]:
    dims = C.aggregation_contract()["aggregations"]["cliente"]["general"]["dimensions"]
    members = dict(dims)
    if periods is not None:
        members["periodo"] = [{p: "data_transacao"} for p in periods]
    if windows is not None:
        members["janela"] = [{f"ultimos{n}Dias": "data_transacao"} for n in windows]
    return [dimension_from_contract(n, m, as_of) for n, m in members.items()]
