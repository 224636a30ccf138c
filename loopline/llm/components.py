"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.llm.work import written


# Nodes that are joined by broadcast: at most so many can each have more than this share of all edges.
MOST_HUBS = 100_000


def with_least(edges: DataFrame) -> DataFrame:
    """Rows with ``m``, the smallest ``b`` among those with the same ``a``; other columns stay.

    The rows of a hub stay spread over all tasks: nodes with more than one in
    ``MOST_HUBS`` of all rows are broadcast, and only the other rows move to
    their node.
    """
    nodes = written(edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "nodes")
    most = (nodes.agg(F.sum("n")).first()[0] or 0) // MOST_HUBS
    hubs = nodes.filter(F.col("n") > most).select("a", "m", F.lit(True).alias("hub"))
    marked = edges.join(F.broadcast(hubs), "a", "left")
    others = marked.filter("hub IS NULL").drop("m").join(nodes.filter(F.col("n") <= most).select("a", "m"), "a")
    return marked.filter("hub").unionByName(others).drop("hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for edges ``a`` - ``b``.

    Alternates two steps until every component is a star around its smallest
    node: each node links its larger neighbours to the smallest one around it,
    then its smaller neighbours likewise. Only edges move between executors;
    nodes that are nobody's neighbour, or their own only, are not listed.
    """
    # Every edge points from a larger node to a smaller one.
    links = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links"
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = written(large.distinct(), "links")
        small = with_least(large)
        own = small.select("a", F.col("m").alias("b"))
        small = small.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.unionByName(own).distinct(), "links")
        repeated = links.groupBy("a").count().filter("count > 1").select("a")
        inner = links.select(F.col("b").alias("a")).distinct().join(links.select("a"), "a", "left_semi")
        if repeated.unionByName(inner).isEmpty():
            own = links.select("b").distinct().select("b", F.col("b").alias("component"))
            return links.unionByName(own.toDF("a", "b")).toDF("node", "component")
