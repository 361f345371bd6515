"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import save


def _minima(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _minima(both).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of these."""
    joined = links.join(_minima(links), "node")
    hung = joined.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return hung.unionByName(joined.select("node", F.col("least").alias("other")))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``node, other``, integers): the smallest node it is connected to.

    Alternates two ways of hanging nodes on smaller ones until the links no
    longer change; the number of passes grows with the logarithm of the
    longest chain. Links with a null end are ignored.
    """
    ordered = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    current, before = save(ordered.distinct(), "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            break
        before = state
        current = save(_small_star(_large_star(current).distinct()).distinct(), "links")
    stars = current.select("node", F.col("other").alias("root"))
    return stars.unionByName(current.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
