"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import stored


#: Links in one file of a step's table, at least: small tables are not spread over a file for each shuffle partition.
LINKS_A_FILE = 100_000


def _settled(edges: DataFrame) -> bool:
    """Whether each node that has a link has no other, so that all links point at roots."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(None).cast("int")))
    return ends.groupBy("node").agg(F.count("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """node, root (the smallest node reachable) for every node of ``links`` (a, b: long).

    Alternates the large-star and small-star steps: every node's larger, then its smaller
    neighbours move to its smallest neighbour, until all links point at roots.  The number of
    steps grows with the logarithm of the component size.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    files = 1 + edges.count() // LINKS_A_FILE  # the steps move links and add none
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(small.distinct().coalesce(files), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b"), F.col("b")).distinct())
