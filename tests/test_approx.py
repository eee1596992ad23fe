"""Approximate metrics stay within their stated bounds of the exact ones."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.plans import card_features as CF
from ledgerlens.plans import cards


def _values(spark, folder):
    raw, segments = cards.read_card_tables(spark, folder)
    rows = cards.eligible_rows(raw, segments).select("client_id", "valor", "estabelecimento").collect()
    vals, merchants = defaultdict(list), defaultdict(set)
    for r in rows:
        if r.valor is not None:
            vals[r.client_id].append(r.valor)
        if r.estabelecimento is not None:
            merchants[r.client_id].add(r.estabelecimento)
        merchants.setdefault(r.client_id, set())
    for v in vals.values():
        v.sort()
    return vals, merchants


def _rank_ok(sorted_vals, value, p):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    assert hi > lo, "not an actual value"
    target = p * n
    slack = max(0.01 * n, 1.0)
    return lo - slack <= target <= hi + slack


def test_amount_quantiles_within_one_percent_of_rank(spark, sf01):
    vals, _ = _values(spark, sf01)
    out = CF.approx_client_amount_quantiles(spark, sf01).collect()
    assert {r.client_id for r in out} == set(vals)
    for r in out:
        v = vals[r.client_id]
        assert r.n == len(v)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, got, p), (r.client_id, p, got)


def test_distinct_merchants_within_five_percent(spark, sf01):
    _, merchants = _values(spark, sf01)
    for r in CF.approx_distinct_merchants(spark, sf01).collect():
        exact = len(merchants[r.client_id])
        assert abs(r.merchants_estimate - exact) <= 0.05 * exact


def test_approx_cube_keeps_exact_metrics(spark, sf001):
    key = ["client_id", "subproduto", "janela", "periodo"]
    exact = CF.customer_feature_cube(spark, sf001)
    approx = CF.approx_customer_feature_cube(spark, sf001)
    assert approx.columns == exact.columns
    same = ["countValor", "somaValor", "maximoValor", "minimoValor", "cluster0A500Valor", "maximoDataTransacao"]
    joined = exact.alias("e").join(approx.alias("a"), key, "full")
    assert joined.where(F.col("e.countValor").isNull() | F.col("a.countValor").isNull()).count() == 0
    for c in same:
        assert joined.where(~F.col(f"e.{c}").eqNullSafe(F.col(f"a.{c}"))).count() == 0, c
    bad = joined.where(F.abs(F.col("e.countDistinctEstabelecimento") - F.col("a.countDistinctEstabelecimento"))
                       > F.col("e.countDistinctEstabelecimento") * 0.05)
    assert bad.count() == 0
