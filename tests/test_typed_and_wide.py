"""Typed columns by contract and the wide feature table."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.slices import camel_label, snake_label
from ledgerlens.operators.rules import cast_texts


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_casts_accept_one_form_only(spark, zone):
    cases = {
        "v": {" 12.505 ": Decimal("12.51"), "-0.005": Decimal("-0.01"), "+7": Decimal("7.00"), "12,50": None, "n/d": None, "NaN": None, "": None,
              "9" * 17: None, "9" * 60: None, None: None},
        "n": {"20240701": 20240701, " -3": -3, "3000000000": None, "1.0": None},
        "t": {"2024-01-01T10:00:00": 1704114000, "2024-01-01 10:00:00.5Z": 1704103200.5, "2024-01-01T10:00:00+02:00": 1704096000,
              "2024-13-01T10:00:00": None, "now": None},
    }
    texts = [{c: t} for c, found in cases.items() for t in found]
    table = spark.createDataFrame([(d.get("v"), d.get("n"), d.get("t"), "x") for d in texts], "v string, n string, t string, other string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        typed = cast_texts(table, {"v": "decimal(18,2)", "n": "int", "t": "timestamp"}, "lost")
        assert typed.dtypes == [("v", "decimal(18,2)"), ("n", "int"), ("t", "timestamp"), ("other", "string"), ("lost", "array<string>")]
        found = typed.select("v", "n", F.unix_micros("t").alias("t"), "lost").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for text, row in zip(texts, found):
        ((column, value),) = text.items()
        wanted = cases[column][value]
        assert row[column] == (wanted * 1_000_000 if column == "t" and wanted else wanted), text
        assert row["lost"] == ([column] if value is not None and wanted is None else []), text


def test_labels_in_both_spellings():
    for camel, snake in {"debitoComAutenticacao": "debito_com_autenticacao", "ultimos365Dias": "ultimos_365_dias", "geral": "geral",
                         "finalSemana": "final_semana", "dia25A31": "dia_25_31", "ultimo1mes": "ultimo_1mes"}.items():
        assert snake_label(camel) == snake
        assert camel_label(camel) == camel
        assert camel_label(snake).lower() == camel.lower()
