"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for the nodes in ``edges``.

    ``edges`` has columns ``a`` and ``b``.  In each round every node takes the
    smallest label around it and then its label's own label, so labels travel
    twice as far each time.  Each round is written to the shared folder.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "components"
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        new = stored(
            lower.join(far, "component").select("node", "was", F.least("component", "beyond").alias("component")), "components"
        )
        labels = new.select("node", "component")
        if new.where("was != component").isEmpty():
            return labels
