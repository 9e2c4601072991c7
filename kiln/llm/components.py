"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (a, b).

    Every round looks up the smallest neighbour of each node, and that one's own
    smallest neighbour. The node and its other smaller neighbours are hung on the
    latter, until every node hangs on its component's smallest. This takes about as
    many rounds as the logarithm of the longest path. Each edge turns into one edge,
    so they never grow in number. They are checkpointed after each round, so that
    lost executors cost one round; the first round reads ``edges`` twice.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    is_open = True
    while is_open:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        next_least = least.select(F.col("a").alias("least"), F.col("least").alias("next"))
        hooks = least.join(next_least, "least", "left").select("a", "least", F.coalesce("next", "least").alias("next"))
        is_least = F.col("b") == F.col("least")
        edges = (edges.join(hooks, "a")
                 .select(F.when(is_least, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("next").alias("b"),
                         (~is_least | (F.col("next") < F.col("least"))).alias("moved")).checkpoint())
        is_open = not edges.where("moved").isEmpty()
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
                   F.struct(F.col("b").alias("node"), F.col("b").alias("component")))
    return edges.select(F.inline(ends)).distinct()
