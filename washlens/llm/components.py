"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has an edge; ``component`` is its smallest reachable node.

    Works on any orderable key. Edges with a null end and loops are ignored. Each round points every
    node's larger neighbours at its smallest one and then shortens those pointers, which ends after
    about log(nodes) rounds, however long the chains are. Neighbours are only aggregated, never
    gathered into one row, and each round's edges are stored, so that no plan grows with the rounds.
    """
    ends = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    pairs = stored(edges.where(F.col(a) != F.col(b)).select(*ends).distinct(), "edges")
    while True:
        # Every node's larger neighbours move to the smallest node it knows.
        both = pairs.unionByName(pairs.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy("low").agg(F.least("low", F.min("high")).alias("root"))
        moved = both.where("high > low").join(smallest, "low").select(F.col("root").alias("low"), "high").distinct()
        # Every node and its smaller neighbours move to the smallest of them.
        roots = moved.groupBy("high").agg(F.min("low").alias("root"))
        joined = moved.join(roots, "high").select(
            F.col("root").alias("low"), F.explode(F.array_distinct(F.array("high", "low"))).alias("high")
        )
        after = stored(joined.where("low != high").distinct(), "edges")
        if after.exceptAll(pairs).isEmpty() and pairs.count() == after.count():
            break
        pairs = after
    return after.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
