"""Mix sources to target weights by repeating, or taking part of, their documents.

Targets come from capped water-filling: the total is shared by weight, a source
above its most allowed repetitions stops there, and the rest is shared again by
weight among the others. A source is then passed through whole as often as it
fits; the last, partial pass takes its documents in a seeded random order up to
the exact word where the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

_SPACE = r"\x20\x09-\x0D"


def count_words(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def first_words(text: str, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, for ``n`` below its number of words."""
    led = F.col(text).rlike(f"^[{_SPACE}]").cast("int")
    rest = F.element_at(F.split(F.col(text), f"[{_SPACE}]+", (n + led + 1).cast("int")), -1)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of ``source, source_size``.

    Sources take ``weights`` in turn, in code point order with null last. Filling
    stops sources in ascending order of size by weight, so one ordered pass finds
    what repeated resharing would.
    """
    in_name_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_name_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
    cap = F.col("source_size") * most
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    # What one unit of weight gets once all sources before this one are full.
    level = left / F.sum("weight").over(later)
    levelled = weighted.withColumn("full", level * F.col("weight") >= cap).withColumn("level", level)
    # The first source that isn't full sets the level for all after it.
    open_level = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), F.col("level")))).over(Window.partitionBy())
    target = F.when(F.col("full"), cap.cast("double")).otherwise(open_level["level"] * F.col("weight"))
    return levelled.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0, buckets: int = 4096,
) -> DataFrame:
    """``id, key, source, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts the words of the text and ``taken`` the words that the mix
    takes, repeats counted, at most ``most`` times ``size``. ``key`` identifies id
    and text, and rows of one key are alike. The same rows and seed give the same
    mix, however the rows are stored. Empty texts take nothing.
    """
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    sized = stored(docs.select(
        F.col(doc_id).alias("id"), key.alias("key"), F.col(source).alias("source"), count_words(text).alias("size"),
    ).withColumn("bucket", F.pmod(F.shiftright("key", 20), F.lit(buckets))), "mix-sizes")

    # Sources times buckets, however many documents there are.
    per_bucket = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, most)
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = per_bucket.withColumn("bucket_end", F.sum("bucket_size").over(running))
    plan = stored(
        ends.alias("e").join(targets.alias("t"), F.col("e.source").eqNullSafe(F.col("t.source")))
        .select("e.*", "source_size", "target", F.round("target").cast("long").alias("words"))
        .withColumn("whole", F.expr("if(source_size = 0, 0L, words div source_size)"))
        .withColumn("last", F.col("words") - F.col("whole") * F.col("source_size"))
        .withColumn("bucket_start", F.col("bucket_end") - F.col("bucket_size")), "mix-plan")

    placed = sized.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bucket") == F.col("p.bucket")),
    ).select("d.*", "source_size", "target", "whole", "last", "bucket_start", "bucket_end")
    cut = (F.col("bucket_start") < F.col("last")) & (F.col("last") < F.col("bucket_end"))
    within = Window.partitionBy("source", "bucket").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bucket_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("last") - start))
    even = placed.where(~cut).withColumn("part", F.when(F.col("bucket_end") <= F.col("last"), F.col("size")).otherwise(0))
    return even.unionByName(placed.where(cut).withColumn("part", part)).select(
        "id", "key", "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: whole copies, and at most one cut text for each source.

    Takes the options of ``mix_sources``. Documents that the mix doesn't take, and
    those without words, are left out.
    """
    alike = mix_sources(docs, doc_id, text, source, **how).groupBy(F.col("key").alias("__key")).agg(
        F.first("size").alias("__size"), F.count("*").alias("__rows"), F.sum("taken").alias("__taken")).where("__taken > 0")
    keyed = docs.withColumn("__key", F.xxhash64(F.lit(how.get("seed", 0)), F.col(doc_id), F.col(text)))
    whole = F.expr("__taken div (__rows * __size)")
    turn = F.row_number().over(Window.partitionBy("__key").orderBy("__key")) - 1
    part = F.col("__taken") - F.col("__rows") * F.col("__size") * whole - turn * F.col("__size")
    shared = keyed.join(alike, "__key").withColumn("__part", F.greatest(F.lit(0), F.least(F.col("__size"), part)))
    sizes = F.concat(F.array_repeat("__size", whole.cast("int")), F.array("__part"))
    copies = shared.withColumn("__words", F.explode(F.filter(sizes, lambda n: n > 0)))
    return copies.withColumn(text, F.when(F.col("__words") < F.col("__size"), first_words(text, F.col("__words")))
                             .otherwise(F.col(text))).select(docs.columns)
