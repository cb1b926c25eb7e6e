"""Placing rows on shards by weighted draws down a tree of regions, racks and shards.

At each level every child draws a number from the row's key, stretched by the
child's weight, and the smallest draw wins. A child's draw depends on nothing
but the key, its name and its weight, so a change of weights moves rows only
into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups of rows that are numbered together within a shard. The table of their
# sizes has at most shards x SLOT_GROUPS rows.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Its rack and region weigh what their shards weigh together."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, regions: int = 2) -> list[Shard]:
    """``shards`` equal shards dealt over ``regions`` of ``racks`` racks each."""
    return [Shard(f"region{i % regions}", f"rack{i // regions % racks}", i) for i in range(shards)]


def _winner(key: Column, level: str, weights: dict) -> Column:
    """The child with the smallest draw: exponential variates with rates in proportion to weight."""
    draws = []
    for name, weight in sorted(weights.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{name}")), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return draws[0]["name"] if len(draws) == 1 else F.array_min(F.array(*draws))["name"]


def _descend(key: Column, shards: Sequence[Shard], levels: Sequence[str], path: str = "") -> Column:
    level, rest = levels[0], levels[1:]
    children: dict = {}
    for s in shards:
        children.setdefault(getattr(s, level), []).append(s)
    winner = _winner(key, path, {name: sum(s.weight for s in below) for name, below in children.items()})
    if not rest:
        return winner
    out = None
    for name, below in sorted(children.items()):
        leaf = _descend(key, below, rest, f"{path}/{name}")
        out = F.when(winner == name, leaf) if out is None else out.when(winner == name, leaf)
    return out


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The shard number of ``key``. Shards of weight 0 get no rows; a null key is a key like any other."""
    return _descend(key, [s for s in shards if s.weight > 0], ("region", "rack", "number"))


def assign_shards(docs: DataFrame, shards: Sequence[Shard], id_column: str = "doc_id",
                  order_by: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place in the shard counted gapless from 0.

    Existing columns of these names are replaced. Slots follow a fixed
    shuffled order, then ``id_column`` and ``order_by``; rows equal in all of
    them take their slots in any order. No task numbers more than a
    1/``SLOT_GROUPS`` part of a shard.
    """
    key = F.col(id_column)
    group = F.pmod(F.xxhash64(key, F.lit("slot"), *order_by), F.lit(SLOT_GROUPS)).cast("int")
    placed = docs.withColumns({"shard": shard_of(key, shards), "__group": group})
    before = Window.partitionBy("shard").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "__group").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("shard", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("shard", "__group").orderBy(id_column, *order_by)
    return placed.withColumn("slot", F.row_number().over(within) - 1).join(
        F.broadcast(offsets), ["shard", "__group"]).withColumn("slot", F.col("slot") + F.col("__offset")).drop(
        "__group", "__offset")
