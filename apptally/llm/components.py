"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.llm.tables import stored


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its least neighbour."""
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hooked = both.join(least, "a")
    if larger_only:
        moved = hooked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = hooked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b) links of long ids -> one row (node, root) per linked node; root is the component's least node.

    Each round shortens the paths, so the number of rounds grows with the
    logarithm of a component's size. Minima are taken before rows meet, and the
    joins can be split where one node has very many links. Null ids and links
    of a node to itself are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = stored(_hook(_hook(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
