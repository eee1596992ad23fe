"""Nearest vectors by inner product, through graphs of near neighbours.

Vectors are dealt to cells by the nearest of some centres, and a task holds one
cell. It links each of its vectors with the nearest others there. A query visits the
cells that lie best for it. There it starts at some entry points and goes on to the
neighbours of the best vectors seen so far. How many cells a query visits, and how
widely it walks in each, is measured on some queries whose true nearest are known.
Vectors move once to their cell and links never leave it. All scores come from the
vectors as given.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

# About so many vectors and queries meet in a task.
CELL_ROWS = 16_000
CELL_QUERIES = 20_000
# The centres are fitted to about so many vectors; every vector gets a cell.
CENTRE_ROWS = 32_768
DEGREE = 16
BACKWARD = 16
ENTRY_POINTS = 512
SAMPLE = 256
STEP = 16
TOGETHER = 128


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) and lengths.min() == width:
        return values.reshape(len(lengths), width)
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
        F.lit(False))


# ------------------------------------------------------------------ within a cell

def neighbour_links(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """For each row the rows of the nearest vectors, and of some that it is nearest to; its own where there are fewer."""
    n = len(vectors)
    most, half_squares = min(DEGREE, n - 1), (vectors ** 2).sum(axis=1) / 2
    near = np.repeat(np.arange(n)[:, None], DEGREE + BACKWARD, axis=1)
    if most < 1:
        return near
    for start in range(0, n, TOGETHER):
        far = half_squares - vectors[start:start + TOGETHER] @ vectors.T
        far[np.arange(len(far)), np.arange(start, start + len(far))] = np.inf
        near[start:start + TOGETHER, :most] = np.argpartition(far, most - 1, axis=1)[:, :most]

    sources, targets = np.repeat(np.arange(n), most), near[:, :most].ravel()
    order = np.random.default_rng(seed).permutation(len(targets))
    order = order[np.argsort(targets[order], kind="stable")]
    counts = np.bincount(targets, minlength=n)
    place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, place = order[place < BACKWARD], place[place < BACKWARD]
    near[targets[order], DEGREE + place] = sources[order]
    return near


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, pool: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``pool`` best vectors that each query comes past; a score is -inf where there are fewer."""
    n, lines = len(queries), np.arange(len(queries))[:, None]
    # Holds for each query and vector the number of the visit that came first.
    seen = np.zeros((n, len(vectors)), np.int32)
    seen[:, entries] = -1
    scores, found = queries @ vectors[entries].T, np.repeat(entries[None], n, axis=0)
    if len(entries) < pool:
        more = pool - len(entries)
        scores, found = np.pad(scores, ((0, 0), (0, more)), constant_values=-np.inf), np.pad(found, ((0, 0), (0, more)))
    done, step = np.isinf(scores), max(STEP, pool // 4)
    while True:
        if scores.shape[1] > pool:
            best = np.argpartition(-scores, pool - 1, axis=1)[:, :pool]
            scores, found, done = (np.take_along_axis(x, best, axis=1) for x in (scores, found, done))
        ahead = np.where(done, -np.inf, scores)
        ahead = np.argpartition(-ahead, step - 1, axis=1)[:, :step]
        fresh = ~done[lines, ahead]
        if not fresh.any():
            return found, scores
        done[lines, ahead] = True
        line, place = fresh.nonzero()
        nodes = links[found[line, ahead[line, place]]]
        line, nodes = np.repeat(line, nodes.shape[1]), nodes.ravel()
        new = seen[line, nodes] == 0
        line, nodes = line[new], nodes[new]
        visit = np.arange(1, len(nodes) + 1, dtype=np.int32)
        seen[line, nodes] = visit
        first = seen[line, nodes] == visit
        line, nodes = line[first], nodes[first]
        counts = np.bincount(line, minlength=n)
        column = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts)
        width = counts.max(initial=0)
        next_scores, next_found = np.full((n, width), -np.inf, scores.dtype), np.zeros((n, width), np.int64)
        next_scores[line, column] = np.einsum("ij,ij->i", queries[line], vectors[nodes])
        next_found[line, column] = nodes
        scores, found = np.hstack([scores, next_scores]), np.hstack([found, next_found])
        done = np.hstack([done, np.isinf(next_scores)])


class _Cell:
    """The linked vectors of a cell, and how widely a query walks among them."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, k: int, judged: int, entries: int, recall: float):
        # By their ids, so that the links do not depend on the order in which rows arrive.
        order = np.argsort(nodes)
        self.nodes, self.vectors, self.k = nodes[order], vectors[order], min(k, len(nodes))
        self.judged, self.recall = min(judged, len(nodes)), recall
        # Less their mean, single precision tells even close vectors apart.
        moved = self.vectors - self.vectors.mean(axis=0)
        self.moved = (moved / (np.abs(moved).max() or 1.0)).astype(np.float32)
        self.links = neighbour_links(self.moved)
        # Long vectors are near to many queries, but few vectors are near to them.
        longest = np.argsort(-(self.vectors ** 2).sum(axis=1), kind="stable")
        starts = np.stack([longest, np.random.default_rng(5).permutation(len(nodes))], axis=1).ravel()
        self.starts = starts[np.sort(np.unique(starts, return_index=True)[1])]
        self.pool, self.entries = 2 * k + STEP, entries

    def _walk(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)
        return _walk(queries, self.moved, self.links, self.starts[:self.entries], self.pool)

    def widen(self, queries: np.ndarray) -> None:
        """Walk more widely until some of ``queries`` find the share ``recall`` of their ``judged`` true nearest."""
        some = queries[::math.ceil(len(queries) / TOGETHER)]
        is_near = np.zeros((len(some), len(self.nodes)), bool)
        np.put_along_axis(is_near, np.argpartition(-(some @ self.vectors.T), self.judged - 1, axis=1)[:, :self.judged], True, axis=1)
        while self.entries < len(self.nodes):
            found, scores = self._walk(some)
            if (np.take_along_axis(is_near, found, axis=1) & np.isfinite(scores)).sum() >= self.recall * is_near.sum():
                break
            self.pool, self.entries = self.pool * 5 // 4, self.entries * 3 // 2 + 1

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best found for each query, best first; a score is -inf where there are fewer."""
        found, scores = self._walk(queries)
        # Some more than asked for are scored exactly, as the walk rounds.
        most = min(self.k + STEP, scores.shape[1])
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        found, there = np.take_along_axis(found, best, axis=1), np.isfinite(np.take_along_axis(scores, best, axis=1))
        exact = np.where(there, np.cumsum(queries[:, None] * self.vectors[found], axis=2)[:, :, -1], -np.inf)
        nodes = self.nodes[found]
        order = np.lexsort((nodes, -exact), axis=1)[:, :self.k]
        return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(exact, order, axis=1)


def _search_cell(width: int, k: int, judged: int, entries: int, recall: float):
    """Task over one cell, its vectors before its queries: ``own_node, node, score`` of the best found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, vectors, cell = [], [], None
        for batch in batches:
            split = len(batch) - int(batch.column("asks").to_numpy(zero_copy_only=False).sum())
            if split:
                nodes.append(batch.column("node")[:split].to_numpy())
                vectors.append(_matrix(batch.column("vector")[:split], width))
            if split == len(batch) or not nodes:
                continue
            owners, queries = batch.column("node")[split:].to_numpy(), _matrix(batch.column("vector")[split:], width)
            if cell is None:
                cell = _Cell(np.concatenate(nodes), np.concatenate(vectors), k, judged, entries, recall)
                vectors.clear()
            cell.widen(queries)
            for start in range(0, len(owners), TOGETHER):
                found, scores = cell.nearest(queries[start:start + TOGETHER])
                there = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(owners[start:start + TOGETHER], there.sum(axis=1))), pa.array(found[there]), pa.array(scores[there])],
                    names=["own_node", "node", "score"])

    return run


# ------------------------------------------------------------------ among cells

def _centres(vectors: np.ndarray, cells: int, seed: int = 3) -> np.ndarray:
    """Means of ``cells`` groups of near vectors."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(6):
        home = _homes(vectors, centres)
        order, counts = np.argsort(home, kind="stable"), np.bincount(home, minlength=len(centres))
        full = counts > 0
        sums = np.add.reduceat(vectors[order], (np.cumsum(counts) - counts)[full], axis=0)
        centres[full] = sums / counts[full, None]
    return centres


def _homes(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    lengths = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([np.zeros(0, np.int64), *[
        np.argmax(vectors[i:i + 1024] @ centres.T - lengths, axis=1) for i in range(0, len(vectors), 1024)]])


def _visits(nodes: DataFrame, asked: np.ndarray, centres: np.ndarray, k: int, recall: float) -> tuple[int, float]:
    """How many cells a query visits to have the share ``recall`` of the true ``k`` nearest of the ``asked`` vectors, and the share there."""
    width = centres.shape[1]
    turns = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, turn = np.zeros((len(asked), 0)), np.zeros((len(asked), 0), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            scores, turn = np.hstack([scores, asked @ vectors.T]), np.hstack([turn, turns[:, _homes(vectors, centres)]])
            if scores.shape[1] > k:
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, turn = np.take_along_axis(scores, best, axis=1), np.take_along_axis(turn, best, axis=1)
        number = np.repeat(np.arange(len(asked)), scores.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(scores.ravel()), pa.array(turn.ravel())], names=["asked", "score", "turn"])

    found = nodes.select("vector").mapInArrow(nearest, "asked long, score double, turn long")
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "turn"))
    counts = found.withColumn("place", place).where(F.col("place") <= k).groupBy("turn").count().orderBy("turn").collect()
    reached, total = 0, sum(r["count"] for r in counts)
    for r in counts:
        reached += r["count"]
        if reached >= recall * total:
            return r["turn"] + 1, reached / total
    return len(centres), 1.0


def _search(nodes: DataFrame, k: int, recall: float) -> DataFrame:
    """``own_node, node, score``: the best found in each visited cell for ``nodes(node, vector, asks)`` that ask, themselves among them."""
    rows, n_queries, width = nodes.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = width or 1

    def some(table: DataFrame, of: int, most: int) -> np.ndarray:
        part = table.where(F.pmod(F.xxhash64("node"), F.lit(max(of, 1))) < most).orderBy("node").select("vector").toArrow()
        return _matrix(part["vector"].combine_chunks(), width) if len(part) else np.zeros((0, width))

    wanted = math.ceil(rows / CELL_ROWS)
    centres = _centres(some(nodes, rows, CENTRE_ROWS), wanted) if wanted > 1 else np.zeros((1, width))
    visits, held = 1, 1.0
    if len(centres) > 1:
        # Half of the allowed loss, and what the cells leave of theirs, is for the walks.
        visits, held = _visits(nodes, some(nodes.where("asks"), n_queries, SAMPLE), centres, k, (1 + recall) / 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, asks = _matrix(batch.column("vector"), width), batch.column("asks").to_numpy(zero_copy_only=False)
            best = np.argpartition(-(vectors[asks] @ centres.T), visits - 1, axis=1)[:, :visits]
            ends = np.concatenate([[0], np.cumsum(asks * visits)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_homes(vectors, centres)), pa.ListArray.from_arrays(pa.array(ends), pa.array(best.ravel()))],
                names=["node", "vector", "asks", "home", "visits"])

    kind = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select("node", "vector", "asks").mapInArrow(
        place, f"node long, vector {kind}, asks boolean, home long, visits array<long>")
    sizes = placed.select(F.col("home").alias("cell"), F.lit(0).alias("query")).unionAll(
        placed.select(F.explode("visits"), F.lit(1))).groupBy("cell").agg(F.count_if(F.col("query") == 0), F.sum("query")).orderBy("cell").collect()
    # A cell of many vectors is cut into shards, which each of its queries visits; many queries are cut into groups.
    plan, tasks = [], 0
    for cell, n, asking in sizes:
        shards, groups = max(1, round(n / CELL_ROWS)), max(1, round(asking / CELL_QUERIES))
        plan.append((cell, tasks, shards, groups))
        tasks += shards * groups
    if not plan:
        plan, tasks = [(0, 0, 1, 1)], 1
    cells = F.broadcast(nodes.sparkSession.createDataFrame(plan, "cell long, first int, shards int, groups int"))
    number = F.xxhash64("node")
    shard, group = F.col("first") + F.pmod(number, "shards").cast("int"), F.col("first") + F.pmod(number, "groups").cast("int") * F.col("shards")
    offered = placed.withColumnRenamed("home", "cell").join(cells, "cell").select(
        "node", "vector", F.lit(False).alias("asks"),
        F.explode(F.sequence(shard, shard + (F.col("groups") - 1) * F.col("shards"), F.col("shards"))).alias("task"))
    asked = placed.where("asks").select("node", "vector", F.explode("visits").alias("cell")).join(cells, "cell").select(
        "node", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(group, group + F.col("shards") - 1)).alias("task"))
    dealt = offered.unionAll(asked).repartitionById(tasks, "task").sortWithinPartitions("asks")
    # The k nearest of a query are spread over the cells that it visits.
    judged = min(k, math.ceil(2 * k / visits))
    return dealt.select("node", "vector", "asks").mapInArrow(
        _search_cell(width, k, judged, ENTRY_POINTS, recall / held), "own_node long, node long, score double")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.97,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for every query row, itself left out.

    Nearness is the inner product in double precision; ties go to the smaller id.
    The search is as wide as it takes to find the share ``recall`` of the true nearest
    of a sample of the queries. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id. Equal vectors,
    told by 128 bits of hashes, are one node of the graph with its smallest ids. Ids
    are taken as unique. Vectors shorter than others end in zeros.
    """
    alike = [F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("other_hash")]
    rows = vectors.where(F.col(vec_id).isNotNull() & _usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).select(
        "*", *alike)
    nodes = stored(rows.groupBy("hash", "other_hash").agg(
        F.min("id").alias("node"), F.first("vector").alias("vector"), F.bool_or("asks").alias("asks")), "nodes")
    members = stored(rows.select("id", "asks", "hash", "other_hash").join(
        nodes.select("hash", "other_hash", "node"), ["hash", "other_hash"]).select("node", "id", "asks"), "members")
    # A query needs k others, so more than k + 1 equal vectors are never all in its result.
    turn = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    ids = members.select("node", F.col("id").alias("vec_id"), turn.alias("turn")).where(F.col("turn") <= k + 1).drop("turn")

    # One more than k, as a query is not in its own result.
    found = _search(nodes, k + 1, recall)
    near = Window.partitionBy("own_node").orderBy(F.desc("score"), "node")
    close = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).drop("place")
    first = Window.partitionBy("own_node").orderBy(F.desc("score"), "vec_id")
    best = close.join(ids, "node").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    asked = members.where("asks").select(F.col("id").alias("query_id"), F.col("node").alias("own_node"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.join(asked, "own_node").where("vec_id != query_id").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
