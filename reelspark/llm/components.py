"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.sources.snapshot import materialize


def is_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("out")).union(links.select("near", F.lit(1 << 40)).distinct())
    return ends.groupBy("node").agg(F.sum("out").alias("out")).where(f"out > 1 and out <> {1 << 40}").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (``a``, ``b``).

    The root is the smallest node of the component.  Each pass links every
    neighbour of a node to the smallest of them, first the larger neighbours,
    then the smaller ones, until the edges are stars around the roots.  Every
    pass is written to the shared folder, so a lost executor repeats one only.
    """
    pairs = edges.select("a", "b").where("a <> b")
    stars = materialize(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(),
                        "links")
    while not is_stars(stars):
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        larger = (both.join(least, "node").where("near > node")
                  .select(F.col("near").alias("node"), F.col("root").alias("near")).distinct())
        least = larger.groupBy("node").agg(F.min("near").alias("root"))
        smaller = larger.join(least, "node")
        stars = materialize(smaller.where("near <> root").select(F.col("near").alias("node"), F.col("root").alias("near"))
                            .unionByName(least.select("node", F.col("root").alias("near"))).distinct(), "links")
    return stars.select("node", F.col("near").alias("root")).unionByName(
        stars.select(F.col("near").alias("node"), F.col("near").alias("root")).distinct())
