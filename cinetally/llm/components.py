"""Connected components of a link table, by alternating star contractions.

Each round joins every node's neighbours to the smallest of them, first on the
larger side and then on the smaller, so paths shrink quickly and the table never
grows. A node's smallest neighbour is a ``min`` aggregate, so a node with very many
links is reduced in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.lineage import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction of ``links`` (a, b with a > b)."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(lowest.select("a", F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: the smallest node reachable from each linked node, itself included.

    Nodes without a link to another node have no row. NULL ends are ignored.
    """
    whole = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = whole.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    pairs = materialize(pairs, "links")
    state = None
    while True:
        pairs = materialize(_star(_star(pairs, True), False), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
