"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in `edges` (a, b); the component is its smallest id.

    Every round gives a node the smallest label among its neighbours and itself, then the label
    of that label, so a chain of n nodes takes about log n rounds. Labels are written after each.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "graph-edges")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")),
                     "graph-labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        nearest = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("jumped"))
        after = written(nearest.join(jump, "next").select("id", F.least("next", "jumped").alias("component"), "old"),
                        "graph-labels")
        labels = after.select("id", "component")
        if after.filter("component != old").isEmpty():
            return labels
