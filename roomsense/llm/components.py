"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.sources.store import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and ``root`` for every node
    except the roots themselves.  Alternates two steps until nothing changes: every node
    ties its larger neighbours to its smallest one, then its smaller neighbours.  The
    number of rounds grows with the logarithm of a component's size, the table of links
    does not grow, and no task needs all links of a node.
    """
    edges = scratch_table(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = scratch_table(_tie(both, F.col("v") > F.col("u")), "links-large")
        edges = scratch_table(_tie(edges, F.lit(True)), "links-small")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state


def _tie(edges: DataFrame, chosen) -> DataFrame:
    """Ties the chosen neighbours ``v`` of each ``u``, and ``u``, to the least of ``u`` and
    its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    tied = edges.where(chosen).join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = least.select("u", F.col("least").alias("v"))
    return tied.unionByName(own).where("u > v").distinct()
