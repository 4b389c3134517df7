"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import written


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for the nodes of ``edges`` (a, b).

    Alternates between linking each node's larger neighbours, and then its
    smaller ones, to the smallest of them, until every component is a star.
    Minima are aggregated before they are shuffled and written before they are
    joined, so that the links of a node with very many may be split.
    """
    links = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = written(larger.groupBy("a").agg(F.min("b").alias("m")))
        smaller = larger.join(least, "a").select("b", "m").where("b != m").toDF("a", "b").union(least.toDF("a", "b"))
        new = written(smaller.distinct())
        if new.count() == links.count() and new.exceptAll(links).isEmpty():
            return new.toDF("node", "root")
        links = new
