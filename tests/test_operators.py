"""Operators on small frames built here, including odd rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlens.functions.jsontext import CLEANUP_RULES, parse_python_records, replace_chain
from ledgerlens.functions.metrics import parse_metrics
from ledgerlens.functions.slices import period_dimension, segment_dimension, window_dimension
from ledgerlens.functions.timeparse import epoch_seconds, local_time_at_offset, wall_clock
from ledgerlens.operators import rules
from ledgerlens.operators import cube as cubes
from ledgerlens.operators.cube import feature_cube
from tests.oracle import rows


def test_rules_keep_contract_semantics(spark):
    df = spark.createDataFrame(
        [("a", "00", 1.0), (None, "00", 2.0), ("b", None, float("nan")), ("c", "51", 3.0)],
        "client_id string, status string, v double")
    assert rules.remove_nulls(df, ["client_id"]).count() == 3  # NaN kept
    assert rules.remove_nulls(df, []).count() == 4
    assert rules.include_only(df, {"status": ["00"]}).count() == 2
    assert rules.exclude(df, {"status": ["51"]}).count() == 2  # null status dropped too
    labelled = rules.case_when(df, {"lbl": {"x": "status = '00'", "y": "status = '51'"}})
    assert [r.lbl for r in labelled.orderBy("v").collect()] == ["x", "x", "y", None]
    with pytest.raises(ValueError):
        rules.sanitize(df, {"drop_everything": []})
    with pytest.raises(ValueError):
        rules.check_columns(df, {"sanitization": {"remove_nulls": ["missing"]}})


def test_date_partition_key_pads_and_nulls(spark):
    df = spark.createDataFrame([(2024, 1, 5), (2024, None, 5)], "ano long, mes long, dia long")
    assert [r.anomesdia for r in rules.date_partition_key(df).collect()] == ["2024-01-05", None]


def test_cube_equals_filter_then_aggregate(spark):
    t = datetime
    df = spark.createDataFrame([
        ("c1", "s1", 10, t(2024, 6, 30, 5, 59)),   # night, age 1
        ("c1", "s1", 20, t(2024, 6, 30, 6, 0)),    # day
        ("c1", "s2", 30, t(2024, 6, 24, 21, 59)),  # age 7
        ("c1", "s1", 40, t(2024, 6, 23, 22, 0)),   # age 8: outside 7 days
        ("c1", "s1", None, t(2024, 6, 29, 12, 0)),
        ("c1", "s1", 50, t(2024, 7, 2, 12, 0)),    # future: in no window
    ], "client_id string, seg string, valor long, t timestamp_ntz")
    dims = [segment_dimension("seg", ["s1", "s2"]), window_dimension("t", "2024-07-01", ["ultimos7Dias"]),
            period_dimension("t", ["diurno", "noturno", "geral"])]
    metrics = parse_metrics([{"count": ["valor", "n"]}, {"soma": ["valor", "s"]}, {"mediana": ["valor", "med"]},
                             {"d1": ["valor", "d1"]}, {"q1": ["valor", "q1"]}, {"desvioPadrao": ["valor", "sd"]},
                             {"cluster0A20": ["valor", "b"]}, {"clusterBeyond20": ["valor", "a"]}])
    got = {(r.subproduto, r.janela, r.periodo): r for r in feature_cube(df, ["client_id"], dims, metrics).collect()}
    g = got[("geral", "ultimos7Dias", "geral")]
    assert (g.n, g.s, g.med, g.b, g.a) == (3, 60, 20.0, 2, 1)
    assert g.d1 == pytest.approx(12.0) and g.q1 == pytest.approx(15.0)
    assert got[("s1", "ultimos7Dias", "noturno")].n == 1
    assert got[("s1", "ultimos7Dias", "noturno")].sd is None  # one value
    assert got[("s2", "ultimos7Dias", "diurno")].n == 1  # 21:59 is still daytime
    assert ("s2", "ultimos7Dias", "noturno") not in got


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-06-30T23:30:00.000001-03:00",), ("2024-07-01T02:30:00Z",),
                                ("2024-06-30T23:30:00",), ("junk",), (None,)], "s string")
    out = [r[0] for r in df.select(local_time_at_offset("s")).collect()]
    assert out[0] == datetime(2024, 6, 30, 23, 30, 0, 1) and out[1] == datetime(2024, 6, 30, 23, 30)
    assert out[2] == datetime(2024, 6, 30, 23, 30) and out[3] is None and out[4] is None
    assert df.select(wall_clock(F.lit("2024-01-01T00:00:01"))).first()[0] == datetime(2024, 1, 1, 0, 0, 1)
    ntz = spark.createDataFrame([(datetime(1970, 1, 1, 0, 0, 1, 500000),)], "t timestamp_ntz")
    assert ntz.select(epoch_seconds("t")).first()[0] == 1


def test_python_records_parser():
    # made-up payload texts for the test
    assert parse_python_records("{'nome': 'a', 'cidade': None, 'comentario': True}") == {
        "valid": True, "records": [{"nome": "a", "cidade": None, "comentario": "true"}]}
    assert parse_python_records("{'nome': 'a'}, {'nome': 'b'}")["records"][1]["nome"] == "b"
    assert parse_python_records("None") == {"valid": True, "records": []}
    assert parse_python_records("[]") == {"valid": True, "records": []}
    assert parse_python_records("{'nome': 'd'agua'}")["valid"] is False
    assert parse_python_records(None)["valid"] is False
    for text in ("()", "{'nome': 1}", "{'nome': ['a']}", "{'nome': b'a'}", "{1: 'a'}", "['a']"):
        assert parse_python_records(text)["valid"] is False, text


def test_cleanup_rules(spark):
    df = spark.createDataFrame([("None NoneX True ''' False_",)], "s string")
    assert df.select(replace_chain("s", CLEANUP_RULES)).first()[0] == "null NoneX true ' False_"


def test_only_one_whole_json_object_is_read(spark):
    from ledgerlens.plans.payloads import one_object

    texts = ['{"a": "x"}', '{"a": "x"} tail', '{"a": "x"}, {"a": "y"}', '["a"]', "", None]
    table = spark.createDataFrame([(t,) for t in texts], "body string")
    assert [r[0] for r in table.select(one_object("body", "a: string")["a"]).collect()] == ["x", *[None] * 5]


def _payments_cube(spark):
    df = spark.createDataFrame([(f"c{i % 7 % 4}", f"m{i % 5}", f"s{i % 3}", i * 37 % 101, datetime(2024, 6, 1 + i % 30, i % 24)) for i in range(200)],
                               "client_id string, destino string, seg string, valor long, t timestamp_ntz")
    dims = [segment_dimension("seg", ["s0", "s1"]), window_dimension("t", "2024-07-01", ["ultimos7Dias", "ultimos30Dias"]),
            period_dimension("t", ["noturno", "geral"])]
    metrics = parse_metrics([{"countDistinct": ["destino", "d"]}, {"soma": ["valor", "s"]}, {"mediana": ["valor", "med"]}])
    return feature_cube(df, ["client_id"], dims, metrics)


def test_cells_are_never_shuffled(spark):
    """Rows are shuffled by their key before they multiply, and an entity's cells lie together."""
    gathered = _payments_cube(spark).groupBy("client_id").agg(F.collect_list("s"))
    plan = gathered._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(client_id" in plan
    assert "ENSURE_REQUIREMENTS" not in plan


def test_distinct_counts_expand_only_rows_without_a_value(spark, monkeypatch):
    expanded, explode = [], cubes._explode_labels
    monkeypatch.setattr(cubes, "_explode_labels", lambda df, names: expanded.append(df) or explode(df, names))
    df = spark.createDataFrame([("a", "x", "s1"), ("a", "y", "s1"), ("a", "x", "s1"), ("a", None, "s2"), ("b", None, "s1")],
                               "k string, other string, seg string")
    cube = feature_cube(df, ["k"], [segment_dimension("seg", ["s1", "s2"])], parse_metrics([{"countDistinct": ["other", "n"]}]))
    assert sorted(map(tuple, cube.collect())) == [
        ("a", "geral", 2), ("a", "s1", 2), ("a", "s2", 0), ("b", "geral", 0), ("b", "s1", 0)]
    assert [df.count() for df in expanded] == [2]


def test_busy_keys_have_the_same_cells(spark, monkeypatch):
    expected = sorted(map(tuple, _payments_cube(spark).collect()))
    monkeypatch.setattr(cubes, "BUSY_ROWS", 40)  # some clients have more rows, some fewer
    assert sorted(map(tuple, _payments_cube(spark).collect())) == expected
