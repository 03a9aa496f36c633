"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of the undirected links ``a``, ``b``.

    Returns ``node`` and ``root``. Every node points at a smaller node of its
    component or at itself. A round hangs the larger of two linked nodes'
    parents below the smaller one and lets all nodes follow their parent's
    parent. Once both ends of every link agree, all parents are the smallest
    nodes. Nodes and links stay in tables throughout.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    roots = stage(roots.select("node", F.least("node", "low").alias("root")), "components")
    while True:
        ends = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a").join(
            roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b"
        )
        hooks = (
            ends.where(F.col("ra") != F.col("rb"))
            .groupBy(F.greatest("ra", "rb").alias("at"))
            .agg(F.min(F.least("ra", "rb")).alias("up"))
        )
        hooks = stage(hooks, "component-hooks")
        if hooks.isEmpty():
            return roots
        parents = roots.select(F.col("node").alias("at"), F.col("root").alias("up"))
        ups = parents.union(hooks).groupBy("at").agg(F.min("up").alias("up"))
        roots = stage(roots.join(ups, F.col("root") == F.col("at")).select("node", F.col("up").alias("root")), "components")
