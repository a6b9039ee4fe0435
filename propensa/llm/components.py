"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that links (`a`, `b`) lead to. Nodes without links are absent.

    Each round gives a node the smallest component among its neighbours, then follows that
    component's own one, so that long chains shorten by half. Every round is written out, which cuts
    the plan's lineage; nothing is collected but the number of changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = cut_lineage(labels, "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        ahead = labels.select(F.col("node").alias("step"), F.col("component").alias("ahead"))
        joined = lower.join(ahead, "step").select("node", "old", F.least("step", "ahead").alias("component"))
        found = cut_lineage(joined, "components")
        labels = found.select("node", "component")
        if found.where("component != old").isEmpty():
            return labels
