"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node of its component.

    Returns (node, label). Each pass takes the smallest label among a node's
    neighbours and then the label of its label, so long chains halve. Labels
    are written as tables between passes; nothing is gathered on the driver
    but the count of changed labels. Links that name a null node are ignored.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("label")))
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(seen, labels["node"] == seen["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        step = materialize(nearer)
        of = step.select(F.col("node").alias("label"), F.col("label").alias("further"))
        jumped = materialize(step.join(of, "label").select("node", "old", F.least("label", "further").alias("label")))
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels
