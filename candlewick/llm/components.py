"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the component's smallest node, for every node of an edge.

    ``edges`` has two columns of one ordered type; direction, repeats and loops do not
    matter, and an edge with a null end is ignored. Two steps alternate until nothing
    changes: every node hangs its larger neighbours below its smallest one, then its smaller
    ones. The number of edges never grows, and the smallest node of a component spreads in a
    number of steps that follows the logarithm of its size. Each step is checkpointed.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    edges, before = edges.distinct().checkpoint(), None
    while True:
        both = edges.unionAll(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where(F.col("other") > F.col("node")).join(smallest, "node")
        edges = larger.select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
        smaller = edges.join(lowest, "high").where(F.col("low") != F.col("root"))
        edges = (
            smaller.select(F.col("low").alias("high"), F.col("root").alias("low"))
            .unionAll(lowest.toDF("high", "low"))
            .distinct()
            .checkpoint()
        )
        # Both steps leave a forest of stars as it is, and change anything else.
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
