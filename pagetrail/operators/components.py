"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.session import written


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    A component is named by its smallest node.  Links with a null end are
    ignored; a link from a node to itself keeps that node as a component.

    Alternates two steps until the links no longer change: every node hangs its
    larger neighbours under its smallest neighbour, then its smaller ones
    together with itself.  The number of rounds grows with the logarithm of the
    longest chain, and there is no limit on it.  Minima are combined map-side
    and written before the join back: small ones are broadcast, so that links
    needn't be brought together by node, and with large ones the rows of a node
    with very many links can be split by adaptive skew handling.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = written(_larger_first(links).distinct(), "stars")
    mark = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = _larger_first(both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                                       F.col("m").alias("b")))
        least = written(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
        stars = written(_larger_first(small).distinct(), "stars")
        last, mark = mark, _fingerprint(stars)
        if mark == last:
            break
    return (nodes.join(stars.select(F.col("a").alias("node"), "b"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of links does: their number and two hash sums."""
    total = "decimal(38,0)"
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast(total)),
                           F.sum(F.xxhash64("b", "a").cast(total))).first())
