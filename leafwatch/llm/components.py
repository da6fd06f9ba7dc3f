"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node it reaches.

    ``links`` has two long columns.  Each round first joins all larger neighbours of a node to
    the smallest node of its neighbourhood, then the node itself and its smaller neighbours.
    The edges stay fewer than the links, every component shrinks to a star in about log(n)
    rounds, and nothing but a count and a checksum comes to the driver.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct(), "links")
    seen = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                     .first())
        if mark == seen or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(),
                       "links")
