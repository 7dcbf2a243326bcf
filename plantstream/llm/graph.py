"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: (node, group).

    Every round gives a node the least group among its neighbours and then
    follows that group's own group, so long chains shorten by half or more.
    Rounds end when no group changes.
    """
    both = written(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                   .union(links.select(F.col("b"), F.col("a"))).distinct(), "graph-links")
    groups = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group"))
                     .withColumn("changed", F.lit(True)), "graph-groups")
    while groups.where("changed").limit(1).count():
        now = groups.select("node", "group")
        near = (both.join(now.withColumnsRenamed({"node": "other", "group": "theirs"}), "other")
                .groupBy("node").agg(F.min("theirs").alias("theirs")))
        nearer = now.join(near, "node").select("node", F.col("group").alias("before"),
                                               F.least("group", "theirs").alias("via"))
        onward = now.withColumnsRenamed({"node": "via", "group": "onward"})
        groups = written(nearer.join(onward, "via").select("node", F.least("via", "onward").alias("group"),
                                                           (F.least("via", "onward") != F.col("before")).alias("changed")),
                         "graph-groups")
    return groups.select("node", "group")
