"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is its smallest node.

    Edges are rewired in turns until nothing changes: every node points its
    larger neighbours, then its smaller ones, at the smallest node it knows.
    That leaves one star per component after a number of turns that grows with
    the logarithm of the longest path. Each turn is stored, so the plan stays
    short and a lost executor costs one turn at most.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "component-links"
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a")
        turned = stored(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a > b")
            .unionByName(smallest.select("a", F.col("least").alias("b")))
            .distinct(),
            "component-links",
        )
        if turned.exceptAll(links).isEmpty() and turned.count() == links.count():
            return turned.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                turned.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = turned
