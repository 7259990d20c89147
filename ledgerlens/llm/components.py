"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie every node's neighbours to the smallest of them.

    ``edges`` points from larger to smaller nodes.  The large star moves the
    larger neighbours, the small star the smaller ones and the node itself.
    """
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low"))) if large else edges
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
    moved = both.join(least, "node").where(F.col("low") > F.col("node") if large else F.col("low") != F.col("root"))
    out = moved.select(F.col("low").alias("node"), F.col("root").alias("low"))
    if not large:
        out = out.unionByName(least.select("node", F.col("root").alias("low")))
    return out.where("node != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    ``links`` holds pairs ``a``, ``b`` in any order.  Nodes without a link are
    not returned.  The number of passes grows with the logarithm of the
    longest chain; each pass is written to the shared folder, so a lost
    executor costs at most one pass.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges, state = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return edges.select("node", F.col("low").alias("component")).unionByName(roots)
        state = now
        edges = materialize(_star(_star(edges, large=True), large=False), "links")
