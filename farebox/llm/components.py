"""Connected components of links between nodes, as joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that it reaches, for links ``a``, ``b``.

    Nodes point at smaller nodes, at first at themselves.  In each round the smallest node known two steps beyond
    any neighbour is offered to a node and to the one it points at, so whole trees move
    at once and the rounds grow with the logarithm of the nodes, also along chains.  They
    end when nothing moves.  Each round is a table in the shared folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both)
    labels = stored(both.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("points"), F.col("node").alias("component")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        offers = labels.join(near, "node").withColumn("least", F.least("near", "component"))
        offers = offers.select(F.explode(F.array(F.struct("node", F.least("points", "least").alias("points")), F.struct(F.col("points").alias("node"), F.col("least").alias("points")))).alias("offer"))
        points = stored(offers.groupBy("offer.node").agg(F.min("offer.points").alias("points")))
        beyond = points.select(F.col("node").alias("points"), F.col("points").alias("component"))
        moved = stored(points.join(beyond, "points").join(labels.select("node", F.col("component").alias("was")), "node"))
        labels = moved.select("node", "points", "component")
        if moved.filter("component <> was").isEmpty():
            return labels.select("node", "component")
