"""Payload jobs and lookups on small rows made up for the test."""

from __future__ import annotations

import pytest

from ledgerlens.plans import cards, payloads


@pytest.fixture
def payload_tables(spark, tmp_path):
    def write(data=None, body=None):
        texts = [(i, t, None) for i, t in enumerate(data or [])] + [(i, None, t) for i, t in enumerate(body or [])]
        spark.createDataFrame(texts, "id_payload long, data string, body string").write.parquet(
            str(tmp_path / "quasi_json_payloads.parquet"))
        return str(tmp_path)
    return write


def test_repair_keeps_quotes_that_pair_up(spark, payload_tables):
    tables = payload_tables(data=[
        '{"nome": "a", "cidade": null}', """{'nome': "d'agua", 'cidade': None}""", "{'nome': 'd'agua'}, {'nome': 'b'}",
        "[]", "None", None, "{'nome'"])
    rows = payloads.quasi_json_repair_records(spark, tables).orderBy("id_payload", "pos").collect()
    assert [(r.id_payload, r.pos, r.nome, r.valid) for r in rows] == [
        (0, 0, "a", True), (1, 0, "d'agua", True), (2, 0, "d'agua", True), (2, 1, "b", True), (6, None, None, False)]


def test_strict_records(spark, payload_tables):
    tables = payload_tables(data=["[{'nome': 'a'}, {'cidade': True}]", "{'nome': 3}", "None", None])
    rows = payloads.quasi_json_strict_records(spark, tables).orderBy("id_payload", "pos").collect()
    assert [tuple(r) for r in rows] == [
        (0, 0, "a", None, None, True), (0, 1, None, "true", None, True),
        (1, None, None, None, None, False), (3, None, None, None, None, False)]


def test_body_members_of_another_type_are_null(spark, payload_tables):
    tables = payload_tables(body=[
        '{"field1": {"a": 1}, "field2": "5", "field3": ["x"]}', '{"field1": "t", "field2": 5, "field3": ["y", null]}',
        '{"field3": ["x"]} tail', "[1]", '{"field3": []}'])
    rows = payloads.payload_body_explode(spark, tables).orderBy("id_payload", "pos").collect()
    assert [tuple(r) for r in rows] == [(0, None, None, 0, "x"), (1, "t", 5, 0, "y"), (1, "t", 5, 1, None)]


def test_inferred_members_survive_a_list_among_the_bodies(spark, payload_tables):
    tables = payload_tables(body=['{"a": 1, "b": "x"}', "[1]", None])
    assert payloads.payload_json_infer(spark, tables).columns == ["id_payload", "a", "b"]


def test_segments_from_a_large_lookup(spark):
    lookup = spark.range(20_000).selectExpr("concat('p', id) as produto_origem", "concat('s', id % 3) as subproduto")
    rows = spark.createDataFrame([("p19999",), ("none",), (None,)], "produto_origem string")
    found = cards.label_segments(rows, lookup.unionAll(lookup))
    assert sorted(r.subproduto for r in found.collect()) == ["erro", "erro", "s1"]
