"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b); root is the least node reached.

    Each pass points all larger, then all smaller neighbours of a node at the least node next to
    it, which merges trees of links into stars in a logarithmic number of passes.  Minima are
    combined before the shuffle and the joins are plain equi-joins, so a node with very many
    links needs no task of its own.  Links of a node with itself give a component of one.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v >= u").join(least, "u")
                 .select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")).distinct())
        large = stored(large, "stars")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select("v", "m").union(least.select("u", "m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = stored(small, "stars")
        # Finished when every node points at exactly one node that points at itself.
        roots = small.where("u = v").select(F.col("u").alias("v"))
        open_nodes = small.groupBy("u").count().where("count > 1").select("u").limit(1).count()
        if not open_nodes and not small.join(roots, "v", "left_anti").limit(1).count():
            return small.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = small
