"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.storage import stored
from reelsight.operators.joins import spread_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of edges (a long, b long); root is the component's smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then link each node and its smaller neighbours to the smallest of
    them. Both keep components intact and together shrink any shape to a star in a
    logarithmic number of steps. A node with very many neighbours is reduced to its smallest
    before the shuffle, and its links are split among tasks. Self-links and repeated links are fine.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = stored(spread_join(both.where("b > a"), low, ["a"], "b").where("b <> m")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links-of-larger")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = spread_join(large, low, ["a"], "b")
        links = stored(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(low).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
