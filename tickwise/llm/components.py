"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import store


def _to_least(links: DataFrame) -> DataFrame:
    """Each row (``a``, ``b``) with ``least``: the smallest of ``a`` and all that it links to."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("__a"), F.least("a", "least").alias("least"))
    return links.join(least, F.col("a") == F.col("__a"))


def roots(links: DataFrame) -> DataFrame:
    """For the long columns ``a`` and ``b`` of ``links``, every node that is not the smallest of
    its component, as ``a``, with that smallest node as ``b``.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest node
    that it knows, which halves the distance to the root about every round. Only links
    travel; none are collected.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        moved = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(moved.unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "links")
