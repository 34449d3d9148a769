"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links ``a``, ``b``.

    Each pass hangs every node's neighbours on the smallest one it knows,
    first the larger neighbours, then the smaller ones (Kiveris et al., 2014),
    until every node hangs on its component's smallest. A node's neighbours are
    never brought together: their minimum is aggregated and joined back.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        after = stored(small, "edges")
        # Done when no node hangs on a node that itself hangs on another.
        if after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and (
                after.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty()):
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
