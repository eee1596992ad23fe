"""How text filters interact: what each removes, repeats and costs in every order.

Each filter leaves a table of the rows that fail it. What a filter removes after
others are its failing rows without those that fail one of the others (a left-anti
join); the rows found there (a left-semi join) are redundant. Both depend only on
which filters came before, not on their order, so the joins run once over all sets
of earlier filters.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

_WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def later_copies(rows: DataFrame, row_id: str, content: str) -> DataFrame:
    """The ``rows`` whose ``content`` a row with a smaller id has too; a null id is never smaller or greater."""
    known = rows.where(F.col(row_id).isNotNull())
    firsts = known.groupBy(content).agg(F.min(row_id).alias(row_id))
    # Joined on both columns: a text that fills a third of all rows is spread by its ids.
    return known.join(firsts, [content, row_id], "left_anti")


def audit_filters(rows: DataFrame, failing: Mapping[str, DataFrame], key: str, part: str, marks: Mapping[str, str]) -> DataFrame:
    """What each filter does at each step of every order of the filters, in each ``part`` of ``rows``.

    ``failing`` names the filters, by one letter each, and the ``rows`` that fail them.
    ``key`` tells all rows apart. ``marks`` maps boolean columns of ``rows`` to the
    names under which their removed rows are counted; a null mark counts as false, and
    a null part as its own part.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails``, the
    marks and ``shapley``. Removed rows fail the step's filter and none before it,
    redundant ones fail both; ``unique_fails`` fail no other filter at all, and
    ``shapley`` sums what the step's filter removes over all orders. Without rows
    there is no part and so no result.
    """
    names = sorted(failing)
    tables = [stored(failing[n].select(key, part, *marks), f"fails-{n}").withColumn("filter", F.lit(i)) for i, n in enumerate(names)]

    # The bits of ``earlier`` are the filters that came before.
    sets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))).alias("earlier")
    fails = reduce(DataFrame.unionByName, tables).select("*", sets).withColumn("member", F.expr("shiftright(earlier, filter) & 1 = 1"))
    # The stored ids are small, but each stands for all its sets: too many rows to broadcast.
    after, before = fails.where("not member"), fails.where("member").select(key, "earlier").hint("merge")
    case = [part, "filter", "earlier"]
    removed = after.join(before, [key, "earlier"], "left_anti").groupBy(*case).agg(
        F.count("*").alias("removed"), *[F.count_if(m).alias(name) for m, name in marks.items()])
    redundant = after.join(before, [key, "earlier"], "left_semi").groupBy(*case).agg(F.count("*").alias("redundant"))

    orders = [(order, step) for order in permutations(range(len(names))) for step in range(len(names))]
    steps = [{"filter_order": "".join(names[f] for f in order), "step": step + 1, "filter": order[step],
              "earlier": sum(1 << f for f in order[:step])} for order, step in orders]
    all_steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:int,earlier:int>>")
    found = rows.groupBy(part).agg(F.count("*").alias("rows")).select(part, "rows", F.inline(all_steps))
    for counts in (removed, redundant):
        same = [F.col(f"f.{c}").eqNullSafe(F.col(f"c.{c}")) for c in case]
        found = found.alias("f").join(counts.alias("c"), reduce(Column.__and__, same), "left").select(
            "f.*", *[F.coalesce(f"c.{c}", F.lit(0)).alias(c) for c in counts.columns if c not in case])

    so_far = Window.partitionBy(part, "filter_order").orderBy("step")
    everywhere = Window.partitionBy(part, "filter")
    return found.select(
        part, "filter_order", "step", (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(everywhere).alias("unique_fails"),
        *marks.values(), F.sum("removed").over(everywhere).alias("shapley"))
