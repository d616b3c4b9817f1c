"""Connected components of a graph given as edges, with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.sources.tables import discard, written


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, label) for the nodes of the edges (a, b): ``label`` is the smallest node they reach.

    Every node takes the smallest label among itself and its neighbours, then
    the label of that label, which halves long chains, until nothing changes.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    old = labels
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        offered = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("best"))
        hop = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        moved = written(
            offered.join(hop, offered["best"] == hop["via"]).select("node", "label", F.least("best", "far").alias("new")),
            "labels",
        )
        done = moved.where(F.col("new") < F.col("label")).isEmpty()
        discard(old)
        old, labels = moved, moved.select("node", F.col("new").alias("label"))
        if done:
            discard(both)
            return labels
