"""The exact best matches of many query vectors, by products of tiles.

Queries and candidates are dealt to the cells of a grid. A task holds the queries
of its cell, takes the candidates as they come, multiplies tile by tile and keeps
each query's best. The lists of a query from all cells then merge in a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

# Numbers that a task holds for its queries, candidates that it sees, queries of a tile, lists merged at once.
HELD_NUMBERS = 24_000_000
SHARD_ROWS = 1_000_000
TILE_ROWS = 256
FAN_IN = 16
_NONE = np.iinfo(np.int64).max
_TOP = "array<struct<loss:long,id:long>>"


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _steps(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components; shorter vectors end in zeros."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) and lengths.min() == width:
        return values.reshape(len(lengths), width)
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def _tile_best(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Losses (scores with the sign changed) and ids of the ``k`` best ``candidates``, which ascend by id."""
    n, queries = len(ids), queries.astype(np.float64)
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest * n < 2 ** 52:
        products = queries @ candidates.T
        # One exact number orders by score, then by id.
        keys = np.arange(n) - products * n
        keys[own[:, None] == ids] = np.inf
        best = np.argpartition(keys, min(k, n) - 1, axis=1)[:, :k]
        losses = -np.take_along_axis(products, best, axis=1).astype(np.int64)
        losses[np.isinf(np.take_along_axis(keys, best, axis=1))] = _NONE
        return losses, ids[best]
    whole = np.vectorize(int, otypes=[object])
    losses = -(whole(queries) @ whole(candidates).T)
    losses[own[:, None] == ids] = _NONE
    best = np.argsort(losses, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(losses, best, axis=1).astype(np.int64), ids[best]


def _cell_best(width: int, scale: int, k: int):
    """Task over one cell, its queries before its candidates: each query's ``k`` best of these candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, owners, vectors = [], [], []
        queries = losses = None
        for batch in batches:
            is_query = batch.column("query").is_valid().to_numpy(zero_copy_only=False)
            split = int(is_query.sum())
            if split:
                part = batch.slice(0, split)
                rows.append(part.column("query").to_numpy())
                owners.append(part.column("id").to_numpy())
                vectors.append(_steps(part.column("vector"), width, scale))
            if split == len(batch) or not rows:
                continue
            if queries is None:
                queries, own = np.concatenate(vectors), np.concatenate(owners)
                vectors.clear()
                if np.abs(queries).max(initial=0) < 2 ** 24:
                    queries = queries.astype(np.float32)
                losses, found = np.full((len(own), k), _NONE), np.zeros((len(own), k), np.int64)
            part = batch.slice(split)
            ids = part.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, candidates = ids[order], _steps(part.column("vector"), width, scale)[order]
            for start in range(0, len(own), TILE_ROWS):
                tile = slice(start, start + TILE_ROWS)
                new_losses, new_ids = _tile_best(queries[tile], own[tile], candidates, ids, k)
                both, both_ids = np.hstack([losses[tile], new_losses]), np.hstack([found[tile], new_ids])
                best = np.lexsort((both_ids, both), axis=1)[:, :k]
                losses[tile], found[tile] = np.take_along_axis(both, best, axis=1), np.take_along_axis(both_ids, best, axis=1)
        if queries is None:
            return
        rows = np.concatenate(rows)
        for start in range(0, len(own), 10_000):
            some = slice(start, start + 10_000)
            there = losses[some] < _NONE
            entries = pa.StructArray.from_arrays([pa.array(losses[some][there]), pa.array(found[some][there])], names=["loss", "id"])
            ends = np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[some]), pa.array(own[some]), pa.ListArray.from_arrays(pa.array(ends), entries)],
                names=["query", "query_id", "top"])

    return run


def best_matches(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding",
                 scale: int = 256) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest inner product for each row that ``is_query`` holds for.

    Components count as ``floor(scale * x)``, so scores are whole numbers and exact;
    one beyond 64 bits is an error. Ties go to the smaller id. All rows are
    candidates, except those with the query's own id; repeated rows each count, as
    queries too. Rows without an id, or whose vector is null or holds a null or
    non-finite component, take no part. Vectors shorter than others end in zeros.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & _finite(F.col(vector)))
    row = [F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")]
    # Written with their numbers, which then stay the same if a task runs again.
    queries = stored(usable.where(is_query).select(F.monotonically_increasing_id().alias("query"), *row), "search-queries")
    n, width = usable.agg(F.count("*"), F.max(F.size(vector))).first()
    groups = math.ceil(queries.count() * (width or 1) / HELD_NUMBERS) or 1
    shards = max(math.ceil(n / SHARD_ROWS), math.ceil(vectors.sparkSession.sparkContext.defaultParallelism / groups))

    # Query group g meets shard s in cell g * shards + s.
    group, shard = F.pmod("query", F.lit(groups)), F.pmod("number", F.lit(shards))
    asked = queries.withColumn("cell", F.explode(F.sequence(group * shards, group * shards + (shards - 1))))
    offered = usable.select(F.lit(None).cast("long").alias("query"), *row, F.monotonically_increasing_id().alias("number")).withColumn(
        "cell", F.explode(F.sequence(shard, shard + (groups - 1) * shards, F.lit(shards).cast("long")))).drop("number")
    cells = asked.unionByName(offered).withColumn("cell", F.col("cell").cast("int")).repartitionById(
        groups * shards, "cell").sortWithinPartitions(F.col("query").asc_nulls_last())
    lists = cells.select("query", "id", "vector").mapInArrow(_cell_best(width or 1, scale, k), f"query long, query_id long, top {_TOP}")
    lists = lists.withColumn("branch", F.spark_partition_id() % shards)
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        lists = lists.groupBy("query", "query_id", (F.col("branch") % shards).alias("branch")).agg(merged)
    return lists.select("query_id", F.posexplode("top").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("match.id").alias("id"), (-F.col("match.loss")).alias("score"))
