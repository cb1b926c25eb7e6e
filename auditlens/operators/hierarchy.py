"""Walking a folder tree stored as an adjacency list (child id, parent id).

``flatten_levels`` walks down from the roots a fixed number of levels, one
join per level, carrying the root's and the level-2 ancestor's names.

``ancestor_chains`` resolves every node's chain to its root at any depth by
pointer doubling: each round joins the node table with itself once and doubles
the distance each node's pointer covers, so a depth of d takes about log2(d)
rounds instead of d. Lineage is cut after every round by a reliable checkpoint
to the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import checkpoint_dir


def flatten_levels(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Nodes (id, name, parent_id) reachable from a root within ``max_depth`` levels.

    Returns id, name, level, domain (the root's name) and sub_domain (null at
    level 1, the node's own name at level 2, the level-2 ancestor's below).
    Nodes whose parent is not in ``nodes`` give no row, nor do their subtrees.
    """
    level = nodes.filter(F.col("parent_id").isNull()).select(
        "id", "name", F.lit(1).alias("level"), F.col("name").alias("domain"),
        F.lit(None).cast("string").alias("sub_domain"),
    )
    out = level
    for depth in range(2, max_depth + 1):
        parents = level.select(
            F.col("id").alias("parent_id"), F.col("domain").alias("_domain"), F.col("sub_domain").alias("_sub")
        )
        level = nodes.join(parents, "parent_id").select(
            "id", "name", F.lit(depth).alias("level"), F.col("_domain").alias("domain"),
            (F.col("name") if depth == 2 else F.col("_sub")).alias("sub_domain"),
        )
        out = out.unionByName(level)
    return out


def ancestor_chains(nodes: DataFrame, separator: str = " / ") -> DataFrame:
    """Every node's full chain to its root, at any depth.

    ``nodes`` has id, name, site_id, parent_id. The result has one row per node
    whose chain reaches a root (a node with null parent): id, depth, root_id,
    root_name, path (names root first, joined by ``separator``), site_id,
    same_site (every node on the chain shares the node's site) and ancestors
    (ids of all proper ancestors). A chain through a missing parent, or a
    cycle, gives no row.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    # State per node: ptr is the first node above the covered segment (null once
    # the root is covered); seg_path/seg_ids cover the node up to below ptr.
    state = nodes.select(
        "id", "site_id",
        F.col("parent_id").alias("ptr"),
        F.col("name").alias("seg_path"),
        F.array().cast("array<bigint>").alias("seg_ids"),
        F.lit(1).alias("seg_len"),
        F.lit(True).alias("seg_same"),
        F.col("name").alias("top_name"),
        F.col("id").alias("top_id"),
    )
    exists = nodes.select(F.col("id").alias("ptr"))
    # Drop nodes whose parent does not exist: their chain can never close.
    state = state.join(exists.withColumn("_ok", F.lit(True)), "ptr", "left").filter(
        F.col("ptr").isNull() | F.col("_ok")
    ).drop("_ok")
    n_nodes = max(nodes.count(), 2)
    rounds = int(math.ceil(math.log2(n_nodes))) + 1
    for _ in range(rounds):
        if state.filter(F.col("ptr").isNotNull()).isEmpty():
            break
        up = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("u_ptr"),
            F.col("seg_path").alias("u_path"),
            F.col("seg_ids").alias("u_ids"),
            F.col("seg_len").alias("u_len"),
            F.col("seg_same").alias("u_same"),
            F.col("site_id").alias("u_site"),
            F.col("top_name").alias("u_top_name"),
            F.col("top_id").alias("u_top_id"),
        )
        # A live pointer to a node that has left the state (its chain broke)
        # breaks this chain too.
        joined = state.join(up, "ptr", "left").filter(F.col("ptr").isNull() | F.col("u_len").isNotNull())
        live = F.col("ptr").isNotNull()
        state = joined.select(
            "id", "site_id",
            F.when(live, F.col("u_ptr")).alias("ptr"),
            F.when(live, F.concat_ws(separator, "u_path", "seg_path")).otherwise(F.col("seg_path")).alias("seg_path"),
            F.when(live, F.concat(F.col("u_ids"), F.array(F.col("ptr")), F.col("seg_ids")))
            .otherwise(F.col("seg_ids")).alias("seg_ids"),
            F.when(live, F.col("seg_len") + F.col("u_len")).otherwise(F.col("seg_len")).alias("seg_len"),
            F.when(live, F.col("seg_same") & F.col("u_same") & (F.col("u_site") == F.col("site_id")))
            .otherwise(F.col("seg_same")).alias("seg_same"),
            F.when(live, F.col("u_top_name")).otherwise(F.col("top_name")).alias("top_name"),
            F.when(live, F.col("u_top_id")).otherwise(F.col("top_id")).alias("top_id"),
        )
        state = state.checkpoint()
    done = state.filter(F.col("ptr").isNull())
    return done.select(
        "id",
        F.col("seg_len").cast("int").alias("depth"),
        F.col("top_id").alias("root_id"),
        F.col("top_name").alias("root_name"),
        F.col("seg_path").alias("path"),
        "site_id",
        F.coalesce(F.col("seg_same"), F.lit(False)).alias("same_site"),
        F.col("seg_ids").alias("ancestors"),
    )
