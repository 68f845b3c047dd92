"""Depth of every node of a forest given by parent links, by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.materialize import materialize


def forest_depths(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """Depth of every node: 1 for a node whose parent is null (a root), the parent's
    depth + 1 otherwise, and null when the chain of parents reaches an id that is not
    a node. Ids must be unique. Returns ``(id_col, depth)``.

    Every round each unresolved node jumps to its pointer's pointer, adding up the
    distance, so a chain of length L is resolved in about log2(L) rounds rather than
    L (Wyllie's list ranking). Each round is one join of the unresolved nodes with all
    nodes on the pointer; many children pointing to one parent are a skewed join key,
    which adaptive execution splits. The state is written to the shared folder after
    every round. A chain that loops is left unresolved after ``max_rounds`` rounds
    (2^64 hops) and gets a null depth.
    """
    state = nodes.select(
        F.col(id_col).alias("id"),
        F.col(parent_col).alias("jump"),
        F.lit(1).alias("dist"),
        F.when(F.col(parent_col).isNull(), F.lit(1)).alias("depth"),
        F.col(parent_col).isNull().alias("done"))
    state = materialize(state, "forest-depth")
    for _ in range(max_rounds):
        pending = state.filter(~F.col("done"))
        if pending.isEmpty():
            break
        targets = state.select(F.col("id").alias("t_id"), F.col("jump").alias("t_jump"),
                               F.col("dist").alias("t_dist"), F.col("depth").alias("t_depth"),
                               F.col("done").alias("t_done"))
        step = pending.join(targets, pending["jump"] == targets["t_id"], "left")
        missing = step["t_id"].isNull()
        resolved = missing | step["t_done"]
        advanced = step.select(
            "id",
            F.when(~resolved, F.col("t_jump")).alias("jump"),
            F.when(resolved, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(missing, F.lit(None).cast("int"))
             .when(F.col("t_done"), F.col("dist") + F.col("t_depth")).alias("depth"),
            resolved.alias("done"))
        state = materialize(state.filter(F.col("done")).unionByName(advanced), "forest-depth")
    return state.select(F.col("id").alias(id_col),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))
