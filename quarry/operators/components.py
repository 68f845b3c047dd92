"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.materialize import store
from quarry.session import new_work_path, path_join


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    tied = down.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``, 64-bit
    integers), where ``component`` is the smallest node that an undirected path reaches.

    Alternating large-star and small-star steps turn each component into a star around
    its smallest node. The number of rounds grows with the logarithm of the graph, a
    node's neighbours are reduced to their minimum inside every task, and the join that
    follows can be split when one node holds many edges. Each round is written to the
    shared folder, in turn to one of two places, so lineage stays short and at most two
    copies exist. Edges with a null end are ignored; a self link names its node.
    """
    work = new_work_path(edges.sparkSession, "components")

    def stored(df: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        kept = store(df, path_join(work, str(turn % 2)))
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(state)

    given = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    links = given.filter("a != b")
    current, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    turn = 0
    while state[0]:
        turn += 1
        current, new_state = stored(_small_star(_large_star(current).distinct()).distinct(), turn)
        if new_state == state:
            break
        state = new_state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = given.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component")))
