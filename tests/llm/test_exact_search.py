"""Best matches against a full scan, on small vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import exact_search
from ledgerlens.llm.exact_search import best_matches

COLUMNS = "vec_id long, embedding array<double>, query long, id string, cell int, vector string"


def full_scan(rows, asked, k):
    """Scores in whole numbers of any size; shorter vectors end in zeros."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, q in usable:
        if asked(i):
            best = sorted((-sum(a * b for a, b in zip(q, c)), j) for j, c in usable if j != i)[:k]
            found += [(i, rank + 1, j, -loss) for rank, (loss, j) in enumerate(best)]
    return sorted(found)


def search(spark, rows, k=5):
    table = spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], COLUMNS).repartition(3)
    return sorted(map(tuple, best_matches(table, F.col("vec_id") % 5 == 0, k).collect()))


@pytest.mark.parametrize("held, shard", [(24_000_000, 1_000_000), (40, 7)])
def test_matches_equal_a_full_scan(spark, monkeypatch, held, shard):
    """Ties, repeated rows, negative and zero vectors, and rows that take no part; in one cell and in many."""
    monkeypatch.setattr(exact_search, "HELD_NUMBERS", held)
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard)
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 4) / 7]) for i in range(120)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[3][1]), (205, [0.0] * 4), (210, [0.5]), (211, []), (None, [1.0] * 4),
             (215, None), (220, [1.0, None, 1.0, 1.0]), (225, [float("nan")] * 4), (226, [float("inf"), 0.0, 0.0, 0.0])]
    assert search(spark, rows) == full_scan(rows, lambda i: i % 5 == 0, 5)


def test_scores_beyond_exact_doubles(spark):
    rows = [(i, [1e5 + i / 256, 3e5 - i / 256, 1.0]) for i in range(12)]
    assert search(spark, rows) == full_scan(rows, lambda i: i % 5 == 0, 5)


def test_few_or_no_candidates(spark):
    assert search(spark, []) == []
    assert search(spark, [(5, [1.0])]) == []
    assert search(spark, [(5, [1.0]), (6, [0.5])]) == [(5, 1, 6, 256 * 128)]
    assert search(spark, [(1, [1.0]), (2, [0.5])]) == []
