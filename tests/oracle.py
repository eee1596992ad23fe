"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "card_txn_raw", "product_segments", "pix_transfers_raw", "payer_payee_state",
    "client_contacts", "quasi_json_payloads", "model_metrics_long", "ticker_updates",
]


class Result:
    """Rows of a DuckDB query with their Python types (dates stay dates)."""

    def __init__(self, columns: list[str], records: list[tuple]):
        self.columns = columns
        self._records = records

    def to_dict(self, _orient: str = "records") -> list[dict]:
        return [dict(zip(self.columns, r)) for r in self._records]


def duck(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return Result(list(rel.columns), rel.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] and abs((pd.Timestamp(a) - pd.Timestamp(b)).total_seconds()) < 1e-3
    return str(a) == str(b)


def rows(df) -> list[dict]:
    """Spark DataFrame -> list of plain dicts."""
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(spark_df, expected, key: list[str], columns: list[str] | None = None) -> None:
    got = rows(spark_df)
    columns = columns or list(expected.columns)
    exp = expected.to_dict("records")
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"

    def k(r):
        return tuple("" if _norm(r[c]) is None else str(_norm(r[c])) for c in key)

    got_by = {}
    for r in got:
        got_by.setdefault(k(r), []).append(r)
    for e in exp:
        cands = got_by.get(k(e))
        assert cands, f"missing key {k(e)}"
        g = cands.pop()
        for c in columns:
            assert _same(g[c], e[c]), f"key {k(e)} column {c}: {g[c]!r} != {e[c]!r}"


def assert_same_multiset(spark_df, expected) -> None:
    """Same rows, counted with repeats, in any order."""
    cols = list(expected.columns)
    got = sorted(tuple("" if _norm(r[c]) is None else str(_norm(r[c])) for c in cols) for r in rows(spark_df))
    exp = sorted(tuple("" if _norm(r[c]) is None else str(_norm(r[c])) for c in cols)
                 for r in expected.to_dict("records"))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
