"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of an edge
    ``(a, b)``; both are longs.

    Each pass links every node's neighbours to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star.  The
    links never outnumber those given, and only minima are grouped.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = written(links, "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
