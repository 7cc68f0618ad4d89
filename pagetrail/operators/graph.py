"""Graph algorithms: PageRank of page-transition graphs and connected
components of visitors linked through shared session ids.

Both run as joins and aggregates over whole tables, whatever the size of a
graph.  Every few rounds the result is written below the session's checkpoint
folder, so a lost executor costs a few rounds at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.operators.components import link_components
from pagetrail.session import written

DAMPING = 0.85
#: Rounds of PageRank that run in one job.
ROUNDS_PER_JOB = 6


def page_rank(edges: DataFrame, tol: float = 1e-11) -> DataFrame:
    """PageRank per graph.

    ``edges``: ``g, src, dst, w`` (one row per distinct edge, weights summed,
    self loops kept).  Returns ``g, node, rank, in_w``.  Ranks of a graph sum
    to 1; mass of nodes without out-edges is spread evenly over the graph.

    The iteration leaves that mass out and scales each graph's ranks at the
    end, which gives the same ranks.  After each job the ranks are also scaled
    so that what flows in and out of the graph balances; this removes the part
    of the error that would fade most slowly.  It stops when no rank moves by
    more than the share ``tol`` of itself within a job.
    """
    edges = edges.select(F.col("g").cast("bigint").alias("g"), "src", "dst",
                         F.col("w").cast("bigint").alias("w"))
    out = edges.groupBy("g", "src").agg(F.sum("w").alias("total"))
    links = written(edges.join(out, ["g", "src"]).select(
        "g", "src", "dst", (F.lit(DAMPING) * F.col("w") / F.col("total")).alias("p")), "links")
    nodes = (edges.select("g", F.col("src").alias("node"), F.lit(1).alias("leaves"),
                          F.lit(0).cast("bigint").alias("in_w"))
             .unionByName(edges.select("g", F.col("dst").alias("node"), F.lit(0).alias("leaves"),
                                       F.col("w").alias("in_w")))
             .groupBy("g", "node").agg(F.max("leaves").alias("leaves"),
                                       F.sum("in_w").alias("in_w")))
    nodes = written(nodes, "nodes")
    ranks = nodes.select("g", "node", F.lit(1 / (1 - DAMPING)).alias("x"))
    while True:
        x = ranks
        for _ in range(ROUNDS_PER_JOB):
            moved = links.join(x.withColumnRenamed("node", "src"), ["g", "src"]).select(
                "g", F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("x"))
            x = (moved.unionByName(nodes.select("g", "node", F.lit(1.0).alias("x")))
                 .groupBy("g", "node").agg(F.sum("x").alias("x")))
        after = written(nodes.join(x, ["g", "node"]).join(
            ranks.withColumnRenamed("x", "before"), ["g", "node"]), "ranks")
        balance = after.groupBy("g").agg((F.count(F.lit(1)) / F.sum(
            F.col("x") * (1 - F.lit(DAMPING) * F.col("leaves")))).alias("scale"))
        after = after.join(balance, "g").withColumn("x", F.col("x") * F.col("scale"))
        ranks = after.select("g", "node", "x")
        moved_most = after.agg(F.max(F.abs(F.col("x") / F.col("before") - 1))).first()[0]
        if moved_most is None or moved_most <= tol:
            break
    sums = after.groupBy("g").agg(F.sum("x").alias("sum"))
    return after.join(sums, "g").select("g", "node", (F.col("x") / F.col("sum")).alias("rank"),
                                        "in_w")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of members linked through shared groups.

    ``memberships``: ``member, grp`` pairs (a member links to every other
    member of any group it belongs to).  Returns ``member, component`` where
    the component is named by its smallest member.  Each member is linked to
    the smallest member of each of its groups, never to all of them; a null
    group links nobody.
    """
    pairs = memberships.select("member", "grp").where("member is not null").distinct()
    least = pairs.where("grp is not null").groupBy("grp").agg(F.min("member").alias("least"))
    links = pairs.join(least, "grp", "left").select(
        F.col("member").alias("a"), F.coalesce("least", "member").alias("b"))
    return link_components(links).withColumnRenamed("node", "member")
