"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthly_lake.session import checkpoint_dir


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    row = links.agg(
        F.count("*"), F.coalesce(F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)")), F.lit(0).cast("decimal(30,0)"))
    ).first()
    return int(row[0]), int(row[1])


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Each round hangs every node's larger neighbours under its smallest neighbour, then every node under the
    smallest of its smaller neighbours. Chains fold in half, so the rounds grow with the logarithm of the longest
    chain. A node with very many links is never gathered: the minimum is pre-aggregated in each task and joined
    back, and adaptive execution splits the join's large partitions. Links with a NULL end are ignored; a node
    linked only to itself forms its own component.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint()
    alone = ends.where("hi = lo").select(F.col("hi").alias("node"))
    pairs = ends.where("hi > lo")
    seen = _fingerprint(pairs)
    while seen[0]:
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        parent = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(parent, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = small.unionByName(parent.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    members = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    linked = members.unionByName(roots)
    single = alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component"))
    return linked.unionByName(single)
