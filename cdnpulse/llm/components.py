"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse.llm.lineage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component
    goes by its smallest node.

    Each pass gives a node the smallest label among its neighbours and then the
    label of that label, so long chains shrink by half or more.  Labels stay in
    Spark; only the number of changes reaches its driver."""
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node")
    labels = checkpointed(labels)
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        up = lower.select(F.col("node").alias("label"), F.col("label").alias("top"))
        jumped = checkpointed(lower.join(up, "label", "left").select(
            "node", F.least("label", "top").alias("label"), "old"))
        labels = jumped.select("node", "label")
        if not jumped.where(F.col("label") < F.col("old")).limit(1).count():
            return labels.withColumnRenamed("label", "component")
