"""Connected components of any graph given as a table of links.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones.  Chains halve in
each round, so rounds grow with the logarithm of the longest chain and there is
no cap on them.  Each step is a grouped minimum (partially aggregated before
the shuffle) and a join, which adaptive execution can split for a node that
holds a large share of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.session import materialize


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    ``links`` has ``hi > lo``.  With ``both_ways`` the larger neighbours of a
    node move to its smallest neighbour, otherwise the smaller ones do.
    """
    if both_ways:
        sides = links.unionAll(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
        least = sides.groupBy("node").agg(F.min("other").alias("top")).select("node", F.least("top", "node").alias("top"))
        moved = links.toDF("other", "node").join(least, "node").select(F.col("other").alias("hi"), F.col("top").alias("lo"))
    else:
        sides = links.toDF("node", "other")
        least = sides.groupBy("node").agg(F.min("other").alias("top"))
        kept = least.toDF("hi", "lo")
        moved = sides.join(least, "node").select(F.col("other").alias("hi"), F.col("top").alias("lo")).unionAll(kept)
    return moved.where("hi <> lo").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Returns ``node, component`` for every node of a link to another node.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node to itself (ignored); links with a null end are
    ignored.  Nodes without links to others are not in the result.
    """
    spark = links.sparkSession
    now = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    now = materialize(spark, now.distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        now = materialize(spark, _hang(_hang(now, True), False), "links")
    roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return now.toDF("node", "component").unionAll(roots)
