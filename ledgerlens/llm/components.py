"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round takes the smallest name among neighbours, then the name that this
    name has itself, so the rounds grow with the logarithm of a chain's length.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = names.join(near, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "near").alias("next"))
        further = names.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        renamed = stored(closer.join(further, "next").select(
            "node", F.least("next", "beyond").alias("component"), (F.col("component") != F.least("next", "beyond"))
            .alias("changed")), "components")
        if renamed.where("changed").isEmpty():
            return names
        names = renamed.select("node", "component")
