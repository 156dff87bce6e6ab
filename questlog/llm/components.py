"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from questlog.config import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has the columns `a` and `b` (of one orderable type). The result has `node` and
    `component`, one row for each node that occurs in a link. Each round a node takes the smallest
    label of its neighbours and then the label of that label, so that the distance covered about
    doubles. Rounds are cut by checkpoints; nothing but the number of changed labels is collected.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        .where("a <> b").distinct().checkpoint()
    )
    labels = edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")
    )
    labels = labels.checkpoint()
    while True:
        near = (
            edges.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        far = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = (
            nearest.join(far, "via")
            .select("node", F.least("via", "far").alias("component"), "old")
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
