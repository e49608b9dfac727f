"""Connected components of nodes linked through shared values.

Nodes that share a value are first tied to the smallest of them, so a value
shared by a large part of all nodes gives one edge a node and never their pairs.
Two steps then alternate on these edges until they stop changing: every node ties
its larger neighbours, then its smaller ones, to the smallest node it can see.  At
the end each node is tied to the smallest node of its component.  The number of
rounds grows with the logarithm of the longest chain.

Each step is one aggregation with map-side partial ``min`` and an equi-join that
adaptive execution splits when a node is tied to very many others.  The edges are
written to the session's shared checkpoint folder in every round, so neither the
plan nor the work after a lost executor grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(edges: DataFrame, node: str = "encounter_id", link: str = "link") -> DataFrame:
    """``node`` and ``component`` (the smallest node id of its component) for every node with an edge.

    ``edges`` holds ``node`` and ``link`` columns; NULLs are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    known = edges.where(F.col(node).isNotNull() & F.col(link).isNotNull()).select(F.col(node).alias("high"), link)
    smallest = known.groupBy(link).agg(F.min("high").alias("low"))
    # A node tied to itself stays in the result when nothing else names it.
    ties = known.join(smallest, link).select("high", "low").distinct().checkpoint()
    state = None
    while (found := _summary(ties)) != state:
        state = found
        ties = _tie_smaller(_tie_larger(ties)).checkpoint()
    return ties.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("component"))


def _summary(ties: DataFrame) -> tuple:
    return tuple(ties.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _tie_larger(ties: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest node among itself and its neighbours."""
    both = ties.select(F.col("high").alias("at"), F.col("low").alias("near")).union(ties.select("low", "high"))
    least = both.groupBy("at").agg(F.least(F.min("near"), "at").alias("low"))
    larger = both.where("near >= at").join(least, "at")
    return larger.select(F.col("near").alias("high"), "low").distinct()


def _tie_smaller(ties: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the smallest of these."""
    least = ties.groupBy("high").agg(F.min("low").alias("least"))
    joined = ties.join(least, "high")
    return joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")).distinct()
