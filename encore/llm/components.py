"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``, `component` being the smallest id reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links with
    a NULL end are ignored. Only minima are aggregated, and joins are by node,
    so a node with very many links does not have to fit into one task.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, path = stored(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        upward = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = upward.groupBy("high").agg(F.min("low").alias("least"))
        downward = upward.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges, following = stored(downward.union(lowest).distinct(), "links")
        discard(spark, path)
        path = following
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
