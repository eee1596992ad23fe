"""Running totals at an instant, where days and ties meet."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.instants import BLOCK, MICROS_PER_DAY, with_earlier, with_spans
from ledgerlens.plans.instant_features import pass_through, velocity_features


def test_earlier_totals_equal_a_plain_sum(spark):
    day = MICROS_PER_DAY
    times = [-day - 1, -1, 0, 0, 1, day - 1, day, day, 3 * day, 3 * day + 5, 9 * day]
    rows = [(k, t, i if i % 3 else None, t) for k in "ab" for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "k string, at long, n long, seen long")
    for r in with_earlier(df, "k", "at", ["n"], ["seen"]).collect():
        before = [x for x in rows if x[0] == r["k"] and x[1] < r["at"]]
        assert r["earlier_n"] == sum(x[2] or 0 for x in before)
        assert r["earlier_seen"] == max((x[3] for x in before), default=None)
    assert with_earlier(df.limit(0), "k", "at", ["n"]).count() == 0


def test_sums_of_spans_reach_across_blocks_of_days(spark):
    day = MICROS_PER_DAY
    times = [-day, -1, 0, 0, day, 30 * day, BLOCK - 1, BLOCK, BLOCK + day, BLOCK + 30 * day, 4 * BLOCK + 1, 4 * BLOCK + 2]
    rows = [(i, k, t, i if i % 3 else None) for k in "ab" for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, k string, at long, n long")
    spans = {"month": (-30 * day, 0), "next": (1, day + 1), "about": (-day, day)}
    found = with_spans(df, "k", "at", spans, ["n"], asks=F.col("id") % 5 != 1, previous="seen").collect()
    assert sorted((r["k"], r["id"]) for r in found) == sorted((r[1], r[0]) for r in rows if r[0] % 5 != 1)
    for r in found:
        mine = [x for x in rows if x[1] == r["k"]]
        for name, (first, end) in spans.items():
            assert r[f"{name}_n"] == sum(x[3] or 0 for x in mine if r["at"] + first <= x[2] < r["at"] + end)
        assert r["seen"] == max((x[2] for x in mine if x[2] < r["at"]), default=None)


def test_payments_are_shuffled_before_questions_multiply_them(spark, capsys):
    at = datetime(2024, 3, 1, 23, 0)
    df = spark.createDataFrame([("p", "c", "m", at, 5)], "id_transacao string, client_id string, destino string, data_transacao timestamp_ntz, valor long")
    velocity_features(df).explain()
    plan = capsys.readouterr().out
    above, below = plan.split("REPARTITION_BY_COL", 1)
    assert "explode(CASE" in above and "explode(CASE" not in below
    assert "Join" not in plan


def test_money_is_passed_on_from_the_next_instant_through_the_last(spark):
    at = datetime(2024, 3, 1, 23, 0)
    rows = [
        ("in1", "a", "m", 100, at), ("same instant", "m", "x", 500, at),
        ("day after", "m", "x", 60, at.replace(day=2)), ("to oneself", "m", "m", 900, at.replace(minute=5)),
        ("in2", "a", "m", 60, at.replace(minute=30)), ("in3", "a", "m", 10, at.replace(day=2)),
    ]
    df = spark.createDataFrame([(i, p, q, Decimal(v), t) for i, p, q, v, t in rows],
                               "id_fim_a_fim string, pagador string, recebedor string, valor decimal(18,2), data_hora timestamp_ntz")
    found = {r["documento"]: (r["recebidas"], r["somaRecebida"], r["repassadas"], r["somaRepassada"]) for r in pass_through(df).collect()}
    assert found == {"m": (3, 170, 1, 60), "x": (2, 560, 0, 0)}
