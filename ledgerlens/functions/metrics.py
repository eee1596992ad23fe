"""Metric kinds of the aggregation contract, as Spark aggregate Columns.

A metric is ``{kind: [input_column, alias]}``. Kinds:

* ``soma`` sum, ``media`` mean, ``maximo`` / ``minimo`` extremes,
  ``desvioPadrao`` sample standard deviation (null for one value),
  ``count`` non-null count, ``countDistinct`` distinct non-null count;
* ``mediana`` and the deciles ``d1``..``d10`` and quartiles ``q1``..``q4``:
  exact percentiles, linear between ranks at p*(n-1);
* ``cluster<lo>A<hi>`` counts lo <= x <= hi (both ends inclusive, so a value
  on a shared edge counts in both buckets); ``clusterBeyond<n>`` (or
  ``clusterAcima<n>``) counts x > n.

All percentiles of one input column share a single array-valued
``percentile`` aggregate, so the group's value histogram is built once. With
``exact=False`` percentiles use ``percentile_approx``, whose buffer per
group is bounded, for groups with too many different values to hold exactly.
Distinct counts are always exact and hold no set of values: they are taken in two
steps and join the other metrics as rows of their own (see ``operators.cube``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percentile fraction of each percentile metric kind: deciles d1..d10,
# quartiles q1..q4 and the median.
PERCENTILE_FRACTIONS: dict[str, float] = {
    "d1": 0.1, "d2": 0.2, "d3": 0.3, "d4": 0.4, "d5": 0.5,
    "d6": 0.6, "d7": 0.7, "d8": 0.8, "d9": 0.9, "d10": 1.0,
    "q1": 0.25, "q2": 0.5, "q3": 0.75, "q4": 1.0,
    "mediana": 0.5,
}

_BETWEEN = re.compile(r"^cluster(\d+)A(\d+)$")
_BEYOND = re.compile(r"^cluster(?:Beyond|Acima)(\d+)$")

# Kinds whose value can be merged from per-batch partial results.
MERGEABLE_KINDS = {"soma", "count", "maximo", "minimo", "media"}

APPROX_PERCENTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class MetricSpec:
    kind: str
    column: str
    alias: str


def parse_metrics(metrics: list[dict[str, list[str]]]) -> list[MetricSpec]:
    """Contract metric list -> specs; unknown kinds raise ``ValueError``."""
    specs = []
    for entry in metrics:
        for kind, (column, alias) in entry.items():
            if not is_known_kind(kind):
                raise ValueError(f"unknown metric kind {kind!r} (alias {alias!r})")
            specs.append(MetricSpec(kind, column, alias))
    return specs


def is_known_kind(kind: str) -> bool:
    return (
        kind in _SIMPLE
        or kind in _DISTINCT
        or kind in PERCENTILE_FRACTIONS
        or bool(_BETWEEN.match(kind))
        or bool(_BEYOND.match(kind))
    )


# Names accepted for the distinct count, camelCase or snake_case.
_DISTINCT = {"countDistinct", "count_distinct"}

_SIMPLE = {
    "soma": lambda c: F.sum(c),
    "media": lambda c: F.avg(c),
    "maximo": lambda c: F.max(c),
    "minimo": lambda c: F.min(c),
    "desvioPadrao": lambda c: F.stddev_samp(c),
    "count": lambda c: F.count(c),
}


def is_distinct_kind(kind: str) -> bool:
    return kind in _DISTINCT


def distinct_count(spec: MetricSpec) -> str:
    """The column of the added rows that carry a group's number of distinct values."""
    return f"__distinct_{spec.alias}"


def bucket_bounds(kind: str) -> tuple[int, int | None] | None:
    """(lo, hi) of a bucket kind; hi is None for the open-ended bucket."""
    m = _BETWEEN.match(kind)
    if m:
        return int(m.group(1)), int(m.group(2))
    m = _BEYOND.match(kind)
    if m:
        return int(m.group(1)), None
    return None


@dataclass
class MetricPlan:
    """Aggregates to compute and the projection that names the results."""

    aggregates: list[Column]
    outputs: list[Column]


def plan_metrics(specs: list[MetricSpec], *, exact: bool = True) -> MetricPlan:
    """Translate specs to one aggregate list plus an output projection."""
    aggregates: list[Column] = []
    outputs: list[Column] = []
    fractions: dict[str, list[float]] = {}
    for spec in specs:
        if spec.kind in PERCENTILE_FRACTIONS:
            fr = fractions.setdefault(spec.column, [])
            if PERCENTILE_FRACTIONS[spec.kind] not in fr:
                fr.append(PERCENTILE_FRACTIONS[spec.kind])
    for column, fr in fractions.items():
        arr = F.array(*[F.lit(f) for f in fr])
        if exact:
            agg = F.percentile(F.col(column), arr)
        else:
            agg = F.percentile_approx(F.col(column), arr, APPROX_PERCENTILE_ACCURACY)
        aggregates.append(agg.alias(_pct_name(column)))

    for i, spec in enumerate(specs):
        c = F.col(spec.column)
        inner = f"__m{i}"
        if spec.kind in PERCENTILE_FRACTIONS:
            idx = fractions[spec.column].index(PERCENTILE_FRACTIONS[spec.kind])
            outputs.append(
                F.element_at(F.col(_pct_name(spec.column)), idx + 1).cast("double").alias(spec.alias)
            )
            continue
        if spec.kind in _DISTINCT:
            agg = F.coalesce(F.sum(distinct_count(spec)), F.lit(0))
        elif spec.kind in _SIMPLE:
            agg = _SIMPLE[spec.kind](c)
        else:
            lo, hi = bucket_bounds(spec.kind)
            agg = F.count_if(c > F.lit(lo)) if hi is None else F.count_if(c.between(lo, hi))
        aggregates.append(agg.alias(inner))
        outputs.append(F.col(inner).alias(spec.alias))
    return MetricPlan(aggregates, outputs)


def _pct_name(column: str) -> str:
    return f"__pct_{column}"


def input_columns(specs: list[MetricSpec]) -> list[str]:
    seen: list[str] = []
    for s in specs:
        if s.column not in seen:
            seen.append(s.column)
    return seen


def half_open_buckets(column: str, edges: list[int], last_closed: bool = True) -> list[Column]:
    """Counts per bucket [e_i, e_{i+1}), the last bounded bucket closed, then > last edge.

    Each non-negative value lands in exactly one bucket; names follow the
    ``cluster<lo>A<hi>Valor`` / ``clusterAcima<n>Valor`` pattern of the cube.
    """
    c = F.col(column)
    cols = []
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        closed = last_closed and i == len(edges) - 2
        cond = (c >= lo) & ((c <= hi) if closed else (c < hi))
        cols.append(F.count_if(cond).alias(f"cluster{lo}A{hi}Valor"))
    cols.append(F.count_if(c > edges[-1]).alias(f"clusterAcima{edges[-1]}Valor"))
    return cols
