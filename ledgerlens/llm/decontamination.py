"""Find and remove passages of a benchmark in training documents.

The benchmark's word windows form a hash set of bounded size that every task
gets; each document's windows are looked up in it, and what it lets through is
compared word by word. Everything runs in SQL functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
LARGEST_TABLE = 1 << 20
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                          "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window: int = WINDOW) -> DataFrame:
    """``words, length, key, items``: every distinct window with the items that hold it.

    An item with fewer words is one window of all its words; one without words has none.
    """
    items = benchmark.select(F.col(item_id).alias("item"), words_of(text).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    each = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return each.groupBy("words").agg(F.collect_set("item").alias("items")).select(
        "words", F.size("words").alias("length"), "items")


def window_keys(words: str, length: int) -> Column:
    """A hash of every window of ``length`` words (of all words, if fewer), from five of them spread over it."""
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    picked = sorted({round(k * (length - 1) / 4) for k in range(5)})

    def keys(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(own) - length, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + k) for k in picked]))

    # Bound to a name of the inner function, the word hashes are computed once for each text.
    return F.flatten(F.transform(F.array(hashed), keys))


def _hash_set(windows: DataFrame) -> Callable[[Column], Column]:
    """A test for window keys, false for nearly all that are not in ``windows``.

    One bit a key in a table of at most ``LARGEST_TABLE`` integers, built where the
    windows are and sent along with the plan. A fuller table only lets more
    candidates through to the comparison of words.
    """
    width = max(6, min(LARGEST_TABLE.bit_length() - 1, (16 * windows.count()).bit_length()))

    def slot(key: Column) -> Column:
        return F.shiftrightunsigned(key, 64 - width).cast("int")

    filled = (
        windows.groupBy(slot(F.col("key")).alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).collect()
    )
    table = [0] * (1 << width)
    for row in filled:
        table[row["slot"]] = row["bits"]
    known = F.from_json(F.lit(json.dumps(table)), "array<bigint>")
    return lambda key: F.getbit(F.get(known, slot(key)), key.bitwiseAND(63).cast("int")) == 1


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """``row, id, n_words, hits, items`` for every row of ``docs``.

    ``hits`` are the different positions (from 0) of words inside any occurrence
    of a benchmark window, ``items`` the benchmark ids with an occurring window.
    A null text has no words; an empty benchmark hits nothing. Rows with equal or
    null ids stay apart, and a null item id is not listed.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, window)
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most one for each size
    key = F.coalesce(*[F.when(F.col("length") == n, F.get(window_keys("words", n), 0)) for n in lengths], F.lit(0))
    holds = _hash_set(windows.select(key.alias("key")))

    def candidates(length: int) -> Column:
        """Starts of windows of ``length`` words whose key is in the table, with their words."""
        likely = F.array_compact(F.transform(window_keys("own", length), lambda key, i: F.when(holds(key), i)))
        return F.transform(likely, lambda i: F.struct(i.alias("at"), F.slice("own", i + 1, length).alias("words")))

    none = F.lit(None).cast("array<struct<at:int,words:array<string>>>")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), words_of(text).alias("own"),
    ).select("row", "id", F.size("own").alias("n_words"),
             (F.concat(*map(candidates, lengths)) if lengths else none).alias("likely"))
    spans = rows.select("row", "id", "n_words", F.explode_outer("likely").alias("span")).select(
        "row", "id", "n_words", "span.at", "span.words")
    covered = F.transform("starts", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))
    return (
        spans.join(windows, "words", "left")
        .withColumn("start", F.when(F.col("length").isNotNull(), F.struct("at", "length")))
        .groupBy("row", "id", "n_words")
        .agg(F.collect_set("start").alias("starts"), F.collect_set("items").alias("items"))
        .select("row", "id", "n_words", F.array_distinct(F.flatten(covered)).alias("hits"),
                F.array_distinct(F.flatten("items")).alias("items"))
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one hit word, and at least one word in twenty hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is contaminated; columns and other rows stay as they are.

    Rows are told apart by a hash of their text, which alone decides.
    """
    key = F.xxhash64(F.col(text))
    found = find_benchmark_words(docs.select(key.alias("key"), text), benchmark, doc_id="key", text=text)
    bad = found.where(is_contaminated(F.size("hits"), F.col("n_words"))).select(F.col("id").alias("__key")).distinct()
    return docs.withColumn("__key", key).join(bad, "__key", "left_anti").select(docs.columns)
