"""Link documents whose sets of word shingles are alike, and name the groups.

Shingles are put in one order, rare ones first. Two alike sets share at least L
shingles among the first ``size - overlap + L`` of each, for any L. Every document
picks its own L: a longer prefix costs more entries but demands more matches.

Sets that share no shingles at all never meet. Groups of many near copies are
joined through one central document instead of through all their pairs, and only
pairs that are still in different groups are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.hashing import LOWER_BYTES, RangeHashes, mixed
from ledgerlens.llm.storage import stored

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH_WORDS = 8
LEVELS = (1, 2, 4, 8)
LOOK_BACK = 8
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BLOCK = 1 << 20


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z read as a-z."""
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACES[data], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes, i = [np.empty(0, dtype=np.uint64)], 0
    while i < len(starts):  # in blocks, to bound what is held for a very long text
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK)))
        ranges = RangeHashes(data[starts[i]:ends[j - 1]], LOWER_BYTES)
        hashes.append(ranges.of(starts[i:j] - starts[i], ends[i:j] - starts[i]))
        i = j
    return np.concatenate(hashes)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of a text; one of all words if there are fewer than ``words``."""
    own = word_hashes((text or "").encode())
    if not len(own):
        return own
    width = min(words, len(own))
    total = np.zeros(len(own) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = mixed(total + own[k:len(own) - width + 1 + k] + np.uint64(k + 1))
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _overlap(size: int) -> int:
    """The fewest shingles that a set of this size shares with one that is alike."""
    return -(-PERCENT * size // 100)


def _screened(texts: DataFrame) -> DataFrame:
    """Keys of texts that share enough shingles with others to have an alike one.

    Looks at a prefix in hash order, which needs no count of the corpus first. An
    alike pair shares L shingles of it, so fewer than L shared with anyone rule a
    text out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, needs, prefixes = set(), [], [], [np.empty(0, dtype=np.uint64)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key in seen:
                    continue
                seen.add(key)
                own = shingles(text.as_py())
                if len(own):
                    need = max(1, len(own) // 12)
                    prefixes.append(own[:len(own) - _overlap(len(own)) + need])
                    keys.append(key)
                    needs.append(need)
            lengths = [len(p) for p in prefixes[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(keys, dtype=np.int64), lengths)),
                 pa.array(np.repeat(np.array(needs, dtype=np.int32), lengths)),
                 pa.array(np.concatenate(prefixes).view(np.int64))], names=["key", "need", "shingle"])

    entries = texts.mapInArrow(run, "key long, need int, shingle long")
    same = Window.partitionBy("shingle")
    shared = entries.withColumn("shared", F.min("key").over(same) != F.max("key").over(same)).where("shared")
    # A key sent by several tasks counts once for each shingle.
    return shared.groupBy("key", "need").agg(F.count_distinct("shingle").alias("n")).where("n >= need").select("key")


def _sets(texts: DataFrame) -> DataFrame:
    """``key, size, shingles, sketch`` of each text. Bit b of the sketch is the parity of the shingles that hash to b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owns = [shingles(t.as_py()) for t in batch.column(1)]
            bits = [np.bincount((o >> np.uint64(20)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
                    for o in owns]
            sketches = np.packbits(np.array(bits, dtype=np.uint8).reshape(len(owns), -1), axis=1).view(np.int64)
            ends = np.cumsum([0, *map(len, owns)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, dtype=np.uint64), *owns]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(owns) + 1, dtype=np.int32) * SKETCH_WORDS),
                                          pa.array(sketches.ravel()))],
                names=["key", "size", "shingles", "sketch"])

    return texts.mapInArrow(run, "key long, size int, shingles array<long>, sketch array<long>")


def _may_link(a: str, b: str) -> Column:
    """False only for pairs that can't be alike: by size, by shingles that no other text has, or by sketch.

    Every differing sketch bit stands for a shingle that only one of both has.
    """
    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"{a}.{name}"), F.col(f"{b}.{name}")

    (m, n), (p, q), (s, t) = both("size"), both("met"), both("sketch")
    apart = reduce(add, (F.bit_count(s[i].bitwiseXOR(t[i])) for i in range(SKETCH_WORDS)))
    return (
        (100 * F.least(m, n) >= PERCENT * F.greatest(m, n))
        & ((100 + PERCENT) * F.least(p, q) >= PERCENT * (m + n))
        & ((100 + PERCENT) * apart <= (100 - PERCENT) * (m + n))
    )


def _prefixes(sets: DataFrame) -> DataFrame:
    """``key, size, met, level, prefix, sketch``: the shingles by which each text is found, rare ones first.

    ``met`` counts the shingles that other texts have too. The level is the one of
    ``LEVELS`` with the least estimated cost: entries read, and candidates that
    match often enough to be compared.
    """
    each = sets.select("key", "size", F.explode("shingles").alias("shingle"))
    counted = each.withColumn("texts", F.count("*").over(Window.partitionBy("shingle"))).where("texts > 1")
    by_text = counted.groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("own"))
    alone = F.col("size") - F.size("own")
    reach = F.col("size") - F.ceil(PERCENT * F.col("size") / 100)

    def prefix(level: int) -> Column:
        return F.slice("own", 1, F.greatest(F.lit(0), reach + level - alone).cast("int"))

    def cost(level: int) -> Column:
        read = F.aggregate(prefix(level), F.lit(0).cast("long"), lambda total, e: total + e["texts"])
        return F.when(F.col("size") - reach >= level, read + 20 * read / level)

    best = F.array_min(F.array(*[F.struct(F.coalesce(cost(n), F.lit(float("inf"))), F.lit(n).alias("level")) for n in LEVELS]))
    chosen = by_text.withColumn("level", best["level"]).withColumn("met", F.size("own"))
    kept = F.coalesce(*[F.when(F.col("level") == n, prefix(n)) for n in LEVELS])
    return (
        chosen.select("key", "size", "met", "level", kept["shingle"].alias("prefix")).where(F.size("prefix") > 0)
        .join(sets.select("key", "sketch"), "key")
    )


def _alike(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of keys whose whole sets are alike.

    Looks at sizes and sketches first, then asks for as many shared prefix shingles
    as the lower level of both, and only then reads the whole sets.
    """
    def both(found: DataFrame, table: DataFrame, test: Column) -> DataFrame:
        x, y = table.alias("x"), table.alias("y")
        return found.join(x, F.col("a") == F.col("x.key")).join(y, F.col("b") == F.col("y.key")).where(test).select("a", "b")

    near = both(pairs, prefixes.select("key", "size", "met", "sketch"), _may_link("x", "y"))
    matches = F.size(F.array_intersect("x.prefix", "y.prefix"))
    often = both(near, prefixes.select("key", "level", "prefix"), matches >= F.least("x.level", "y.level"))
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    union = F.size("x.shingles") + F.size("y.shingles") - shared
    return both(often, sets.select("key", "shingles"), 100 * shared >= PERCENT * union)


def _pairs_apart(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts in different groups that share prefix shingles and may be alike.

    A pair is wanted once, not once for each shared shingle. It is left out where
    one of the shingles just before the shared one is shared as well, since the pair
    is found there or further ahead. At the first shared shingle, what both texts
    have from there on bounds what they can share.
    """
    placed = prefixes.join(groups, F.col("key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "key"))
    split = placed.select("component", F.explode("prefix").alias("shingle")).groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"))
    open_shingles = stored(split.where("low != high").select("shingle"), "open-shingles")
    entries = placed.select("key", "component", "size", "met", "sketch", "prefix", F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle", "key", "component", "size", "met", "sketch", (F.col("met") - F.col("at")).alias("left"),
        F.slice("prefix", F.greatest(F.lit(1), F.col("at") + 1 - LOOK_BACK), F.least(F.col("at"), F.lit(LOOK_BACK))).alias("before"))
    found = stored(entries.join(open_shingles, "shingle"), "open")
    x, y = found.alias("x"), found.alias("y")
    return x.join(
        y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.key") < F.col("y.key"))
        & (F.col("x.component") != F.col("y.component"))
        & ((100 + PERCENT) * F.least("x.left", "y.left") >= PERCENT * (F.col("x.size") + F.col("y.size")))
        & ~F.arrays_overlap("x.before", "y.before") & _may_link("x", "y"),
    ).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()


def link_texts(texts: DataFrame) -> DataFrame:
    """``node, component`` of all linked texts of ``texts(key, id, text)``, one or more rows a key."""
    texts = texts.select("key", "id", "text")
    first = texts.groupBy("key").agg(F.min("id").alias("id"))  # copies stay spread by their ids in the join
    wanted = stored(_screened(texts.select("key", "text")).join(first, "key"), "screened")
    chosen = texts.join(wanted, (texts["key"] == wanted["key"]) & texts["id"].eqNullSafe(wanted["id"]))
    sets = stored(_sets(chosen.select(texts["key"], "text")).dropDuplicates(["key"]), "shingle-sets")
    prefixes = stored(_prefixes(sets), "prefixes")

    # The text with the smallest share of shingles of its own is the likeliest centre of a group.
    entries = prefixes.select("key", (1 - F.col("met") / F.col("size")).alias("own"), F.explode("prefix").alias("shingle"))
    centres = entries.groupBy("shingle").agg(F.min(F.struct("own", "key")).alias("c"), F.count("*").alias("n"))
    spokes = entries.join(centres.where("n > 1").select("shingle", F.col("c.key").alias("centre")), "shingle").where("key != centre")
    pairs = spokes.select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b")).distinct()
    links = stored(_alike(pairs, prefixes, sets), "alike")
    groups = connected_components(links)

    more = stored(_alike(_pairs_apart(prefixes, groups), prefixes, sets), "alike")
    return groups if more.isEmpty() else connected_components(links.unionAll(more))


def group_alike(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, key, n_shingles, component_id`` for every row of ``docs``.

    A set holds the distinct shingles of five words (the whole text, if it has
    fewer); texts link when the sets share at least 75 % of their union.
    ``component_id`` is the smallest id reachable by links. A text that is null or
    without words has no shingles and its own id as component. Null ids are passed
    over when a component is named. ``key`` is equal for equal texts.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).alias("text"))
    groups = link_texts(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(shingles(t.as_py())) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, type=pa.int64())],
                                             names=["id", "key", "n_shingles"])

    kind = docs.schema[doc_id].dataType.simpleString()
    sized = texts.mapInArrow(count, f"id {kind}, key long, n_shingles long")
    placed = stored(sized.join(groups, F.col("key") == F.col("node"), "left").select(
        "id", "key", "n_shingles", F.coalesce("component", "key").alias("group")), "grouped")
    named = placed.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return placed.join(named, "group", "left").select("id", "key", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_alike(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of alike texts: the smallest id's. Texts without words are all kept."""
    groups = group_alike(docs, doc_id, text)
    leaders = groups.where((F.col("n_shingles") > 0) & F.col("id").eqNullSafe(F.col("component_id")))
    # Ids may repeat, so one text is chosen for each group, and one row of that text.
    chosen = leaders.groupBy("component_id").agg(F.min("key").alias("__key")).withColumnRenamed("component_id", "__id")
    has_words = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    own = docs.withColumn("__key", F.xxhash64(F.col(text)))
    kept = own.where(has_words).alias("d").join(
        chosen.alias("c"), F.col(f"d.{doc_id}").eqNullSafe(F.col("c.__id")) & (F.col("d.__key") == F.col("c.__key")), "left_semi")
    return kept.dropDuplicates([doc_id, "__key"]).select(docs.columns).unionAll(docs.where(~has_words))
