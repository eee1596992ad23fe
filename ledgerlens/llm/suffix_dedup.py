"""Remove passages that occur more than once anywhere in a corpus.

A passage of ``WIDTH`` bytes is found through its anchor, the ``CORE`` bytes in it
with the smallest hash, which copies share wherever they stand. Suffixes start at
anchors instead of at every byte. Those whose anchor occurs in other
surroundings are range-partitioned by their first bytes with sampled splitters.
Each bucket sorts its suffixes by multikey quicksort, and the text before the
anchors in the same way; neighbours that agree far enough on both sides are
copies. Passages that could continue in another bucket are compared across the
boundary.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import RangeHashes, mixed
from ledgerlens.llm.storage import stored

WIDTH, CORE = 200, 40
BUCKET_ROWS, SAMPLED = 50_000, 20
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, from minima to both sides of block borders."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, ~np.uint64(0))]).reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n - width + 1], up[width - 1:n])


def anchored_runs(text: bytes) -> np.ndarray:
    """Rows of (anchor hash, run hash, first start, end of starts, anchor place).

    Each run holds the successive passages with one anchor; every passage of the
    text is in exactly one run. Equal run hashes mean equal bytes throughout.
    """
    found, data = [np.empty((0, 5), dtype=np.uint64)], np.frombuffer(text, dtype=np.uint8)
    for begin in range(0, len(data) - WIDTH + 1, _BLOCK):
        part = data[begin:begin + _BLOCK + WIDTH - 1]
        ranges = RangeHashes(part)
        cores = ranges.of_width(CORE)
        ranked = (cores & ~_PLACE) | np.arange(len(cores), dtype=np.uint64)
        anchors = (_smallest_in_windows(ranked, WIDTH - CORE + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        ends = np.append(starts[1:], len(anchors))
        places = anchors[starts]
        whole = mixed(ranges.of(starts, ends - 1 + WIDTH) + (places - starts).astype(np.uint64))
        found.append(np.column_stack(
            [cores[places], whole, *((x + begin).astype(np.uint64) for x in (starts, ends, places))]))
    return np.concatenate(found)


def _runs(texts: DataFrame) -> DataFrame:
    """``anchor, run, doc, start, stop, place, settled``; copies within a batch are settled at once.

    Only the first of them goes on under its anchor, counted twice. The others are
    spread, so that no task gets all copies of a text that fills the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [anchored_runs((t.as_py() or "").encode()) for t in batch.column(1)]
            rows = np.concatenate([np.empty((0, 5), dtype=np.uint64), *each])
            docs = np.repeat(batch.column(0).to_numpy(), [len(e) for e in each])
            _, first, which, copies = np.unique(rows[:, 1], return_index=True, return_inverse=True, return_counts=True)
            settled = np.arange(len(rows)) != first[which]
            spread = mixed(docs.view(np.uint64) + rows[:, 2])
            columns = [np.where(settled, spread, rows[:, 0]), np.where(settled, spread, rows[:, 1]), docs]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.view(np.int64)) for c in columns), *(pa.array(c.astype(np.int32)) for c in rows[:, 2:].T),
                 pa.array(copies[which] > 1)],
                names=["anchor", "run", "doc", "start", "stop", "place", "copied"])

    return texts.mapInArrow(
        run, "anchor long, run long, doc long, start int, stop int, place int, copied boolean")


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Order rows of bytes by multikey quicksort, eight bytes a key; only ties go on to the next key."""
    words = keys.view(">u8").astype(np.uint64)
    order, group, tied = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    for column in words.T:
        word = column[order[tied]]
        by = np.lexsort((word, group[tied]))
        order[tied], word, own = order[tied][by], word[by], group[tied]
        new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (word[1:] != word[:-1])]))
        sizes = np.diff(np.append(new, len(tied)))
        group[tied] = np.repeat(tied[new], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            break
    return order


def _padded(texts: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(t[:width].ljust(width, b"\0") for t in texts), dtype=np.uint8).reshape(-1, width)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order, and how many first bytes each row shares with the one before it."""
    order = multikey_order(keys)
    differ = keys[order[1:]] != keys[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1])
    return order, np.concatenate([[0], shared])


def _shared_bytes(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:n], np.uint8) != np.frombuffer(b[:n], np.uint8))
    return int(differ[0]) if len(differ) else n


def compare_bucket(bucket: pd.DataFrame, below: bytes | None, above: bytes | None) -> pd.DataFrame:
    """``doc, start, stop`` of passages with a copy in the bucket, and ``passage`` for those to compare elsewhere.

    ``bucket`` has ``doc, place, before, suffix``; ``below`` and ``above`` are its splitters.
    """
    n, side = len(bucket), WIDTH - CORE
    after = bucket.suffix.str.len().to_numpy()
    before = bucket.before.str.len().to_numpy()
    right, right_shared = _ranks(_padded(bucket.suffix + bucket.before.map(lambda b: b[::-1]), WIDTH + side))
    left, left_shared = _ranks(_padded(bucket.before.map(lambda b: b[::-1]), side))
    docs, places, out = bucket.doc.to_numpy(), bucket.place.to_numpy(), []
    reach = np.zeros(n, dtype=np.int64)
    for splitter in (below, above):
        if splitter is not None:
            reach = np.maximum(reach, [_shared_bytes(s + b[::-1], splitter) for s, b in zip(bucket.suffix, bucket.before)])
    for back in range(side + 1):  # passages that start this many bytes before their anchor
        rows = np.flatnonzero((before >= back) & (after >= WIDTH - back))
        if not len(rows):
            continue
        right_group, left_group = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
        right_group[right] = np.cumsum(right_shared < WIDTH - back)
        left_group[left] = np.cumsum(left_shared < back) if back else 0
        _, which, copies = np.unique(right_group[rows] * (n + 1) + left_group[rows], return_inverse=True, return_counts=True)
        start = places[rows] - back
        repeated = copies[which] > 1
        out.append(pd.DataFrame({"doc": docs[rows], "start": start, "passage": None})[repeated])
        near = np.flatnonzero(reach[rows] >= WIDTH - back)
        if len(near):
            passages = [bucket.before.iat[r][before[r] - back:] + bucket.suffix.iat[r][:WIDTH - back] for r in rows[near]]
            out.append(pd.DataFrame({"doc": docs[rows][near], "start": start[near], "passage": passages}))
    found = pd.concat(out) if out else pd.DataFrame({"doc": [], "start": [], "passage": []})
    inner = found[found.passage.isna()].sort_values(["doc", "start"])
    new = ((inner.doc != inner.doc.shift()) | (inner.start != inner.start.shift() + 1)).cumsum()
    runs = inner.groupby(new).agg(doc=("doc", "first"), start=("start", "first"), stop=("start", "last"))
    outer = found[found.passage.notna()].assign(stop=lambda x: x.start)
    joined = pd.concat([runs.assign(passage=None), outer])[["doc", "start", "stop", "passage"]]
    return joined.assign(stop=joined.stop + WIDTH)


def _compared(suffixes: DataFrame) -> DataFrame:
    """``doc, start, stop`` of all passages of ``suffixes(doc, place, before, suffix)`` that occur twice."""
    rows = suffixes.count()
    buckets = -(-rows // BUCKET_ROWS)
    splitters: list[bytes] = []
    if buckets > 1:
        every = max(1, rows // (buckets * SAMPLED))
        drawn = suffixes.where(F.pmod(F.xxhash64("doc", "place"), F.lit(every)) == 0).select("suffix", "before")
        sample = sorted(bytes(r["suffix"]) + bytes(r["before"])[::-1] for r in drawn.toLocalIterator())
        splitters = sorted({sample[i * len(sample) // buckets] for i in range(1, buckets)}) if sample else []

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(bucket=[
                bisect_right(splitters, s + b[::-1]) for s, b in zip(batch.suffix, batch.before)])

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        k = int(bucket.bucket.iat[0])
        return compare_bucket(bucket, splitters[k - 1] if k else None, splitters[k] if k < len(splitters) else None)

    found = stored(
        suffixes.mapInPandas(place, "doc long, place int, before binary, suffix binary, bucket int")
        .groupBy("bucket").applyInPandas(compare, "doc long, start int, stop int, passage binary"), "repeats")
    copies = F.count("*").over(Window.partitionBy("passage"))
    across = found.where("passage is not null").withColumn("copies", copies).where("copies > 1")
    return found.where("passage is null").select("doc", "start", "stop").unionAll(across.select("doc", "start", "stop"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``doc, start, stop`` of bytes in passages that occur twice in ``texts(doc, text)``; ranges may overlap."""
    by_anchor, by_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    marked = stored(
        _runs(texts).withColumn("shared", F.min("run").over(by_anchor) != F.max("run").over(by_anchor))
        .withColumn("turn", F.row_number().over(by_run.orderBy("doc", "start")))
        .withColumn("repeated", F.max("copied").over(by_run) | (F.count("*").over(by_run) > 1))
        .where(F.col("repeated") | F.col("shared"))
        .withColumn("compared", F.col("shared") & (F.col("turn") == 1))
        .select("doc", "start", "stop", "place", "repeated", "compared"), "runs")
    raw = F.col("text").cast("binary")
    suffixes = stored(
        marked.where("compared").join(texts, "doc").select(
            "doc", "place",
            F.substring(raw, F.col("start") + 1, F.col("place") - F.col("start")).alias("before"),
            F.substring(raw, F.col("place") + 1, F.col("stop") - 1 + WIDTH - F.col("place")).alias("suffix"),
        ), "suffixes")
    copies = marked.where("repeated").select("doc", "start", (F.col("stop") - 1 + WIDTH).alias("stop"))
    return copies.unionAll(_compared(suffixes))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_bytes, removed, kept`` for every row of ``docs``.

    ``removed`` lists the maximal ranges of UTF-8 bytes covered by passages of
    ``WIDTH`` bytes that also start somewhere else, in the same text or another;
    ``kept`` is the rest. A null text is empty. Rows with equal id and text count
    as two occurrences.
    """
    texts = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    ranges = repeated_ranges(texts.select("doc", "text")).groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                raw, spans, rest, end = text.as_py().encode(), [], [], 0
                for r in ranges.as_py() or ():
                    if spans and r["start"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], r["stop"])
                    else:
                        spans.append(r)
                for span in spans:
                    rest.append(raw[end:span["start"]])
                    end = span["stop"]
                removed.append(spans)
                kept.append(b"".join([*rest, raw[end:]]))
                sizes.append(len(raw))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, batch.schema.field(2).type),
                 pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return texts.join(ranges, "doc", "left").select("id", "text", "ranges").mapInArrow(
        cut, f"id {kind}, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")
