"""Connected components of a large graph, by stars that are drawn towards each component's smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.session import run_dir
from revloom.sources.sinks import write_table


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node, ``root``, for every node of ``edges`` (``a``, ``b``) that is not a root itself.

    Each step links every node's neighbours to the smallest of them, first the larger ones, then the smaller
    ones.  The number of steps grows with the logarithm of the graph's size.  Nodes with very many neighbours are
    aggregated before they are joined.  Each step's links are written to the shared folder, which cuts their lineage.
    """

    def stored(links: DataFrame) -> DataFrame:
        return write_table(links, run_dir(links.sparkSession, "components"))

    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.filter("a <> b").distinct())
