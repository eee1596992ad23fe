"""Totals of an entity up to any instant, without one task per entity.

A sliding window function would add up every frame anew and put a busy entity into
one task. Here each row asks for the running total before its instant, and a window's
total is the difference of two of them. Days are added up first, so that a task holds
one entity's rows of one day.

``with_spans`` is for windows of bounded length about each row. It deals the rows once,
by entity and block of days, and the questions multiply them only where they then are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
BLOCK = 60 * MICROS_PER_DAY


def micros(time: str | Column) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time) if isinstance(time, str) else time)


def from_micros(count: str) -> Column:
    """The wall-clock time that many microseconds after 1970 began; the reverse of ``micros``."""
    return F.timestamp_add("MICROSECOND", F.col(count), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def with_earlier(rows: DataFrame, key: str, at: str, sums: Sequence[str], latest: Sequence[str] = ()) -> DataFrame:
    """Add to each row the sums and the greatest values over the rows of its ``key`` with a smaller ``at``.

    ``at`` is a whole number of microseconds. The new columns are named ``earlier_<column>``:
    0 for sums, null for greatest values, where there are no such rows. A row that only
    asks holds null in these columns. Neither ``key`` nor ``at`` may be null.
    """
    rows = rows.withColumn("__day", F.floor(F.col(at) / MICROS_PER_DAY))
    days = rows.groupBy(key, "__day").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])
    earlier_days = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(key, "__day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    before = days.select(key, "__day", *[F.sum(c).over(earlier_days).alias(f"__{c}") for c in sums],
                         *[F.max(c).over(earlier_days).alias(f"__{c}") for c in latest])
    added = {f"earlier_{c}": F.coalesce(F.sum(c).over(same_day), F.lit(0)) + F.coalesce(f"__{c}", F.lit(0)) for c in sums}
    added |= {f"earlier_{c}": F.greatest(F.max(c).over(same_day), F.col(f"__{c}")) for c in latest}
    return rows.join(before, [key, "__day"]).withColumns(added).drop("__day", *[f"__{c}" for c in (*sums, *latest)])


def with_spans(rows: DataFrame, key: str, at: str, spans: Mapping[str, tuple[int, int]], sums: Sequence[str],
               *, asks: Column | None = None, previous: str | None = None) -> DataFrame:
    """The rows that ask, with the sums over the rows of their ``key`` in each span of time about them.

    A span ``(first, end)`` covers the rows from ``at + first`` until before ``at + end``, in
    microseconds; its sums are named ``<span>_<column>``, and are 0 where it has no rows.
    ``previous`` names a column for the latest smaller ``at`` of the key, however long ago.
    All rows ask unless ``asks`` says which; no two of these may be equal. Neither ``key``
    nor ``at`` may be null.
    """
    first, end = min(a for a, _ in spans.values()), max(b for _, b in spans.values())

    def block(time: Column) -> Column:
        return F.floor(time / BLOCK)

    own = rows.withColumns({"__block": block(F.col(at)), "__asks": F.lit(True) if asks is None else asks, "__seen": F.col(at)})
    near = F.explode(F.sequence(block(F.col(at) - end + 1), block(F.col(at) - first)))
    beside = own.select(key, at, *sums, F.col("__block").alias("__home"), near.alias("__block")).where("__block != __home").drop("__home")
    together = own.unionByName(beside, allowMissingColumns=True)
    if previous:
        # The latest row of all earlier blocks stands for them.
        earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
        last = own.groupBy(key, "__block").agg(F.max(at).alias(at)).withColumn(at, F.max(at).over(earlier)).where(F.col(at).isNotNull())
        together = together.unionByName(last.withColumn("__seen", F.col(at)), allowMissingColumns=True)

    place = [key, "__block"]
    offsets = sorted({0, *(n for span in spans.values() for n in span)})
    asked = F.when(F.col("__asks"), F.array(*[F.lit(n).cast("long") for n in offsets])).otherwise(F.array(F.lit(0).cast("long")))
    events = together.repartition(*place).withColumn("__offset", F.explode(asked)).withColumn("__when", F.col(at) + F.col("__offset"))
    before = Window.partitionBy(*place).orderBy("__when").rangeBetween(Window.unboundedPreceding, -1)
    itself = F.col("__offset") == 0
    totals = {f"__{c}": F.sum(F.when(itself, F.col(c))).over(before) for c in sums}
    known = events.withColumns(totals | {"__last": F.max(F.when(itself, F.col("__seen"))).over(before)}).where("__asks")

    def total(column: str, offset: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("__offset") == offset, F.col(f"__{column}"))), F.lit(0))

    found = [(total(c, b) - total(c, a)).alias(f"{name}_{c}") for name, (a, b) in spans.items() for c in sums]
    if previous:
        found.append(F.max(F.when(itself, F.col("__last"))).alias(previous))
    others = [c for c in rows.columns if c != key]
    return known.groupBy(*place, *others).agg(*found).drop("__block")
