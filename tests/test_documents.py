"""Serving documents: parsing the JSON gives back the cube, with defaults."""

from __future__ import annotations

import json
import math
from ledgerlens.plans import model_metrics as MM
from tests.oracle import rows

TIME_METRICS = {"maximoDataTransacao", "minimoDataTransacao"}


def _iso(v):
    if v is None:
        return None
    text = v.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (f".{v.microsecond:06d}" if v.microsecond else "")


def test_model_documents_nest_the_pivot(spark, sf001):
    wide = {(r["nome_visao"], r["valor_visao"], r["data_processamento"]): r for r in rows(MM.model_metrics_pivot(spark, sf001))}
    docs = rows(MM.model_metrics_documents(spark, sf001))
    assert len(docs) == len(wide)
    for d in docs:
        view, entity = d["cod_chav_patc"].split("#", 1)
        src = wide[(view, entity, d["data_processamento"])]
        tree = json.loads(d["metricas"])
        for m in MM.MODELS:
            for w in MM.WINDOWS:
                for x in MM.METRICS:
                    assert tree[m][w][x] == (src[f"{m}_{w}_{x}"] or 0)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(client_id")
