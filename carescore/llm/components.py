"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.stored import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node at the least node among them and itself.

    A large star moves the greater neighbours, a small star the lesser ones
    and the node itself.  Edges are (a, b) with b < a.
    """
    if large:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, as (node, component).

    links has the columns a and b (BIGINT), in any order and with repeats.
    Each pass shuffles the links twice and halves the depth of the trees at
    least, so the number of passes grows with the logarithm of the longest
    chain.  Nodes without links are absent from the result.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "links")
        seen = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
