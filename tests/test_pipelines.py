"""Contract-driven pipelines and the specific-feature merge."""

from __future__ import annotations

import json

import pytest

from ledgerlens.functions.slices import snake_label
from ledgerlens.operators.cube import merge_cell_frames


def test_merge_cell_frames_adds_columns_and_cells(spark):
    cube = spark.createDataFrame([("c", "geral", "w", "geral", 3)], "k string, subproduto string, janela string, periodo string, n long")
    extra = spark.createDataFrame([("c", "geral", "w", "geral", 7), ("c", "x", "w", "geral", 1)],
                                  "k string, subproduto string, janela string, periodo string, dias long")
    out = {(r.subproduto): (r.n, r.dias) for r in merge_cell_frames(cube, [extra], ["k"], ["subproduto", "janela", "periodo"]).collect()}
    assert out == {"geral": (3, 7), "x": (None, 1)}


def snake_labels(contract):
    """The same contract with its labels in snake_case."""
    text = json.dumps(contract)
    for _, spec in contract["aggregations"].items():
        for members in spec["general"]["dimensions"].values():
            for label in {label for m in members for label in m}:
                text = text.replace(f'{{"{label}":', f'{{"{snake_label(label)}":')
    return json.loads(text)
