"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (its first two columns,
    integers); the component is its smallest node.

    Neighbours are linked to the smallest node near them, alternately among the
    larger and the smaller ones, until every component is a star. That takes a
    logarithmic number of rounds. A node with very many neighbours is reduced to
    one row per task before the shuffle; the result is written before it is joined,
    so that Spark can split the neighbours. Tables of nodes are small when written
    and large in memory, so none is sent whole to every task.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    loops = pairs.where("u = v").select(F.col("u").alias("node"))
    pairs = stored(pairs.where("u > v"), "edges")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least = stored(least, "least")
        large = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "larger")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("node")).unionByName(loops).distinct().join(stars.hint("merge"), "node", "left_anti")
    return stars.unionByName(roots.select("node", F.col("node").alias("component")))
