"""The feature cube: every metric for every cell of the dimensions' product.

Plan, chosen for large and skewed inputs:

1. Deal the rows by their keys, as they are, to partitions of a bounded number
   of rows. This is the only shuffle, and it moves each row once.
2. Tag each row with one array of matching labels per dimension (members
   overlap, so a row matches many) and ``explode`` these. The rows multiply
   where they are and nothing of that is shuffled.
3. One ``groupBy(keys + dimension labels)`` with all aggregates.
4. Unpack the shared percentile arrays into the named metrics.

Keys with very many rows would fill a partition each. Their rows stay where they
were read, and are shuffled by key *and* cell after a partial aggregation, so that
a hot entity's cells spread over many tasks. The result is partitioned by its keys,
so whatever gathers the cells of an entity needs no further shuffle.

Distinct counts hold no set of values. Each pair of key and value is found once,
with the cells it occurs in as bits, and then counted in each of these cells. The
counts enter the ``groupBy`` of step 3 as rows of their own. Bits merge like sums,
so neither a busy key nor a popular value fills a task.

Cells where an entity has no rows produce no row, and a view only covers
rows whose key columns are all non-null.

``multi_view_cube`` computes several views (say customer, merchant and
customer-merchant pair) from one scan and one shuffle: the view becomes one
more exploded tag, and key columns a view does not use are null.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import MetricSpec, distinct_count, is_distinct_kind, plan_metrics
from ledgerlens.functions.slices import Dimension
from ledgerlens.operators.rules import union_by_name

WORD_BITS = 62
PARTITION_ROWS = 40_000
BUSY_ROWS = 200_000


def _explode_labels(df: DataFrame, names: list[str]) -> DataFrame:
    """Explode each label array, dropping rows whose array was empty.

    ``explode_outer`` plus a null filter is used instead of ``explode`` so the
    optimizer does not infer a "non-empty array" filter and push a second
    copy of every predicate below the projection.
    """
    for name in names:
        others = [c for c in df.columns if c != name]
        df = df.select(*others, F.explode_outer(name).alias(name))
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return df.where(cond)


def feature_cube(
    df: DataFrame,
    keys: list[str],
    dimensions: list[Dimension],
    metrics: list[MetricSpec],
    *,
    exact: bool = True,
) -> DataFrame:
    """Per key and cell with at least one row: the aliased metrics.

    ``df`` must hold the key columns, every metric input column and the
    columns the dimension predicates read. Output columns: keys, one label
    column per dimension, then the metric aliases in the given order.
    """
    inputs = [c for c in _metric_inputs(metrics) if c not in keys]

    def cells(rows: DataFrame) -> DataFrame:
        tagged = rows.select(*keys, *inputs, *[d.label_array().alias(d.name) for d in dimensions])
        return _aggregate_cells(tagged, keys, {d.name: d.labels for d in dimensions}, metrics, exact)

    return _by_key(df.where(_keys_present(keys)), keys, keys, cells)


def _by_key(rows: DataFrame, keys: list[str], out_keys: list[str], cells: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``cells`` of all ``rows``, partitioned by ``out_keys``, which hold the ``keys`` of the rows.

    Keys are counted by their hashes. It does no harm if a key shares that of a busy one.
    """
    own = F.xxhash64(*keys)
    sizes = rows.groupBy(own.alias("key")).agg(F.count("*").alias("n"))
    total, busy = sizes.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > BUSY_ROWS, F.col("key")))).first()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-(total or 0) // PARTITION_ROWS))
    if not busy:
        return cells(rows.repartition(parts, *keys))
    quiet = cells(rows.where(~own.isin(busy)).repartition(parts, *keys))
    return quiet.unionByName(cells(rows.where(own.isin(busy))).repartition(parts, *out_keys))


def _aggregate_cells(tagged: DataFrame, keys: list[str], labels: dict[str, list[str]], metrics: list[MetricSpec],
                     exact: bool) -> DataFrame:
    """The metrics per key and cell; ``tagged`` holds the labels a row has in each dimension as an array."""
    distinct = [m for m in metrics if is_distinct_kind(m.kind)]
    if len(distinct) == len(metrics):
        # A row with a value already shows in the counts of its cells.
        rows = tagged.where(reduce(Column.__and__, [F.col(m.column).isNull() for m in distinct]))
    else:
        rows = tagged
    cells = _explode_labels(rows, list(labels))
    for m in distinct:
        counts = _distinct_cells(tagged, keys, labels, m.column, distinct_count(m))
        cells = cells.unionByName(counts, allowMissingColumns=True)
    group = [*keys, *labels]
    plan = plan_metrics(metrics, exact=exact)
    return cells.groupBy(*group).agg(*plan.aggregates).select(*group, *plan.outputs)


def _distinct_cells(tagged: DataFrame, keys: list[str], labels: dict[str, list[str]], column: str, out: str) -> DataFrame:
    """The number of distinct non-null values of ``column`` per key and cell, as ``out``."""
    *outer, inner = labels
    parts = [labels[inner][i:i + WORD_BITS] for i in range(0, len(labels[inner]), WORD_BITS)]
    width = len(parts[0])
    in_word = WORD_BITS // width
    # A block is all cells that differ in the last dimension only; a word holds some blocks.
    blocks = list(product(*[labels[name] for name in outer], parts))
    has = {(name, label): f"__{i}_{j}" for i, name in enumerate(labels) for j, label in enumerate(labels[name])}
    flags = tagged.where(F.col(column).isNotNull()).select(
        *keys, F.col(column).alias("__value"), *[F.array_contains(name, label).alias(flag) for (name, label), flag in has.items()])

    bits = [reduce(Column.bitwiseOR, [F.when(F.col(has[inner, label]), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                                      for i, label in enumerate(part)]).alias(f"__p{n}") for n, part in enumerate(parts)]
    flags = flags.select("*", *bits)

    def bits_of(block: tuple, place: int) -> Column:
        *outside, part = block
        inside = reduce(Column.__and__, [F.col(has[pair]) for pair in zip(outer, outside)], F.lit(True))
        return F.when(inside, F.shiftleft(f"__p{parts.index(part)}", place * width)).otherwise(F.lit(0).cast("long"))

    words = [reduce(Column.bitwiseOR, [bits_of(b, place) for place, b in enumerate(blocks[i:i + in_word])])
             for i in range(0, len(blocks), in_word)]
    pairs = flags.groupBy(*keys, "__value").agg(*[F.bit_or(w).alias(f"__w{i}") for i, w in enumerate(words)])

    places = [{"word": n // in_word, "bit": n % in_word * width + i, **dict(zip(labels, (*outside, label)))}
              for n, (*outside, part) in enumerate(blocks) for i, label in enumerate(part)]
    schema = T.StructType([T.StructField("word", T.IntegerType()), T.StructField("bit", T.IntegerType()),
                           *[T.StructField(name, T.StringType()) for name in labels]])
    listed = pairs.select(*keys, F.array(*[f"__w{i}" for i in range(len(words))]).alias("__words"),
                          F.explode(F.from_json(F.lit(json.dumps(places)), T.ArrayType(schema))).alias("__cell"))
    there = listed.where(F.getbit(F.col("__words")[F.col("__cell")["word"]], F.col("__cell")["bit"]) == 1)
    return there.select(*keys, *[F.col("__cell")[name].alias(name) for name in labels]).groupBy(*keys, *labels).agg(
        F.count("*").alias(out))


def entity_profile(df: DataFrame, keys: list[str], metrics: list[MetricSpec], *, exact: bool = True) -> DataFrame:
    """The metric list per key, over all of the key's rows (no cells)."""
    plan = plan_metrics(metrics, exact=exact)
    rows = df.select(*dict.fromkeys([*keys, *_metric_inputs(metrics)]))
    for m in metrics:
        if is_distinct_kind(m.kind):
            pairs = df.where(F.col(m.column).isNotNull()).select(*keys, F.col(m.column).alias("__value")).distinct()
            counts = pairs.groupBy(*keys).agg(F.count("*").alias(distinct_count(m)))
            rows = rows.unionByName(counts, allowMissingColumns=True)
    out = rows.groupBy(*keys).agg(*plan.aggregates)
    return out.select(*[F.col(k) for k in keys], *plan.outputs)


def _metric_inputs(metrics: list[MetricSpec]) -> list[str]:
    seen: list[str] = []
    for m in metrics:
        if m.column not in seen:
            seen.append(m.column)
    return seen


def _keys_present(keys: list[str] | tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass(frozen=True)
class View:
    """A named entity grain: its key columns and its dimensions."""

    name: str
    keys: tuple[str, ...]
    dimensions: tuple[Dimension, ...]


def multi_view_cube(
    df: DataFrame,
    views: list[View],
    metrics: list[MetricSpec],
    *,
    exact: bool = True,
    view_column: str = "visao",
) -> DataFrame:
    """``feature_cube`` of several views in one pass.

    Output: the view name, the union of all views' key columns (null where a
    view does not use one), the dimension labels and the metrics. All views
    must have dimensions of the same names (members may differ).
    """
    dim_names = [d.name for d in views[0].dimensions]
    for v in views:
        if [d.name for d in v.dimensions] != dim_names:
            raise ValueError(f"view {v.name!r} has dimensions {[d.name for d in v.dimensions]}, expected {dim_names}")
    all_keys: list[str] = []
    for v in views:
        all_keys += [k for k in v.keys if k not in all_keys]
    # A metric may read a key column (distinct merchants per customer); it reads
    # an unmasked copy, since key columns are nulled for views without them.
    renamed = {c: (f"__in_{c}" if c in all_keys else c) for c in _metric_inputs(metrics)}

    tags = F.filter(
        F.array(*[F.when(_keys_present(v.keys), F.lit(v.name)) for v in views]), lambda x: x.isNotNull()
    )
    tagged = df.withColumn(view_column, F.explode(tags))
    view = F.col(view_column)

    def per_view(pick) -> Column:
        out = None
        for v in views:
            val = pick(v)
            out = F.when(view == v.name, val) if out is None else out.when(view == v.name, val)
        return out

    own_keys = {f"__key_{k}": F.when(view.isin([v.name for v in views if k in v.keys]), F.col(k)) for k in all_keys}
    labels = {name: list(dict.fromkeys(label for v in views for label in v.dimensions[i].labels)) for i, name in enumerate(dim_names)}
    keys = [view_column, *all_keys]

    def cells(rows: DataFrame) -> DataFrame:
        labelled = rows.select(
            view,
            *[F.col(f"__key_{k}").alias(k) for k in all_keys],
            *[F.col(c).alias(r) for c, r in renamed.items()],
            *[per_view(lambda v, i=i: v.dimensions[i].label_array()).alias(name) for i, name in enumerate(dim_names)],
        )
        return _aggregate_cells(labelled, keys, labels, [MetricSpec(m.kind, renamed[m.column], m.alias) for m in metrics], exact)

    return _by_key(tagged.withColumns(own_keys), [view_column, *own_keys], keys, cells)


def merge_cell_frames(cube: DataFrame, frames: list[DataFrame], keys: list[str], labels: list[str]) -> DataFrame:
    """Add product-specific frames to a cube, one row per key and cell.

    Each extra frame holds the keys, the cell labels and its own feature
    columns. Frames are stacked by column name and rows of the same key and
    cell merge, keeping the first non-null value of every column; a cell only
    in an extra frame becomes a row of its own.
    """
    stacked = union_by_name([cube, *frames])
    group = [*keys, *labels]
    values = [c for c in stacked.columns if c not in group]
    return stacked.groupBy(*group).agg(*[F.first(c, ignorenulls=True).alias(c) for c in values])
