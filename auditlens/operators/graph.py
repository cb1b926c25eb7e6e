"""Connected components of an edge list by alternating star contraction.

Each round links every node's larger neighbours to the smallest node it knows
(large star), then its smaller neighbours likewise (small star). Components
collapse to stars in a logarithmic number of rounds, whatever their diameter,
and the loop ends only when a round changes nothing. Lineage is cut after each
round by a reliable checkpoint to the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize


def _star(edges: DataFrame, hub: str, leaf: str) -> DataFrame:
    """Per ``hub``, its smallest known node joined back to each of its edges."""
    smallest = edges.groupBy(F.col(hub).alias("_hub")).agg(F.min(leaf).alias("_least"))
    return edges.join(smallest, F.col(hub) == F.col("_hub")).withColumn("_least", F.least("_least", hub))


def _contract(edges: DataFrame) -> DataFrame:
    """One round over (hi, lo) edges with hi > lo."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    large = _star(both, "hi", "lo").filter(F.col("lo") > F.col("hi")).select(
        F.col("lo").alias("hi"), F.col("_least").alias("lo"))
    large = large.filter(F.col("hi") != F.col("lo")).distinct()
    small = _star(large, "hi", "lo")
    moved = small.select(F.col("lo").alias("hi"), F.col("_least").alias("lo"))
    kept = small.select("hi", F.col("_least").alias("lo"))
    return moved.unionByName(kept).filter(F.col("hi") != F.col("lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst).

    The component is the smallest node id in it. Edges with a null end are
    ignored.
    """
    edges = materialize(edges.select("src", "dst").dropna())
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    stars = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()
    before = None
    while True:
        stars = materialize(_contract(stars))
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            break
        before = state
    return nodes.join(stars, F.col("node") == F.col("hi"), "left").select(
        "node", F.coalesce("lo", "node").alias("component"))
