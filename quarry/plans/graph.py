"""Jobs over a directed link graph given as adjacency lines ``node: t1 t2 ...``:
edges, degrees, breadth-first search, shortest routes and connected components."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.graph import line_node, line_targets
from quarry.operators.components import connected_components
from quarry.operators.materialize import WorkTables, materialize, publish
from quarry.session import new_work_path
from quarry.sources import sinks
from quarry.sources.readers import read_table

TABLE = "graph_links"

PATH_SCHEMA = T.StructType([T.StructField("node", T.LongType()),
                            T.StructField("parent", T.LongType()),
                            T.StructField("distance", T.IntegerType())])


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select("line")


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lines from a folder of text files."""
    return spark.read.text(folder).select(F.col("value").alias("line"))


def line_nodes(lines: DataFrame) -> DataFrame:
    """Nodes that have a usable line of their own (possibly with no targets)."""
    return lines.select(line_node(F.col("line")).alias("node")).filter(F.col("node").isNotNull())


def graph_edges(lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)``, self links included."""
    parsed = lines.select(line_node(F.col("line")).alias("src"), line_targets(F.col("line")).alias("t"))
    return (parsed.filter(F.col("src").isNotNull())
                  .select("src", F.explode("t").alias("dst"))
                  .distinct())


def run_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_edges(load(spark, data_dir))


_EDGES_SQL = """
usable AS (
  SELECT TRY_CAST(regexp_extract(line, '^([0-9]+):', 1) AS BIGINT) AS src,
         regexp_extract(line, '^[0-9]+:(.*)$', 1) AS rest
  FROM graph_links WHERE regexp_matches(line, '^[0-9]+:')),
edges AS (
  SELECT DISTINCT src, TRY_CAST(t AS BIGINT) AS dst
  FROM (SELECT src, unnest(regexp_split_to_array(trim(rest), '\\s+')) AS t FROM usable WHERE src IS NOT NULL)
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)
"""

GRAPH_EDGES_SQL = "WITH " + _EDGES_SQL + "SELECT src, dst FROM edges"


def graph_degrees(lines: DataFrame) -> DataFrame:
    """Out-degree (distinct targets) and in-degree (distinct sources) of every node with
    a line or an incoming edge, computed in one aggregation over tagged rows."""
    edges = graph_edges(lines)
    tagged = (edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"))
              .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))
              .unionByName(line_nodes(lines).select("node", F.lit(0).alias("o"), F.lit(0).alias("i"))))
    return tagged.groupBy("node").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                      F.sum("i").cast("bigint").alias("in_degree"))


def run_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_degrees(load(spark, data_dir))


GRAPH_DEGREES_SQL = "WITH " + _EDGES_SQL + """,
nodes AS (SELECT src AS node FROM usable WHERE src IS NOT NULL UNION SELECT dst FROM edges)
SELECT n.node, coalesce(o.c, 0)::BIGINT AS out_degree, coalesce(i.c, 0)::BIGINT AS in_degree
FROM nodes n
LEFT JOIN (SELECT src, count(*) AS c FROM edges GROUP BY src) o ON o.src = n.node
LEFT JOIN (SELECT dst, count(*) AS c FROM edges GROUP BY dst) i ON i.dst = n.node
"""


# --- breadth-first search ------------------------------------------------------------

def bfs_distances(edges: DataFrame, source: int = 1, target: int | None = None, max_hops: int = 6,
                  snapshots: str | None = None) -> DataFrame:
    """Breadth-first search from ``source``: ``(node, parent, distance)`` for every node
    reached, where parent is the smallest node one step closer with an edge to it.

    Round i adds the nodes at distance i. The search stops after ``max_hops`` rounds,
    after the round that reaches ``target``, or when a round adds nothing.

    The edges are worked out once and kept for all rounds, dealt out by both ends, so that
    no partition holds all links of a hub. Candidates are reduced to one row per node
    (smallest parent) before they are checked against the known nodes, so a node linked
    from the whole frontier costs one row. Each round's new level is written under
    ``snapshots`` as the folder ``distance=i``; the known nodes after round i are the
    folders ``distance <= i``, which is also how every round cuts its lineage. A folder
    that exists already is refused, since levels of another search would mix with these.
    """
    spark = edges.sparkSession
    base = snapshots or new_work_path(spark, "bfs")
    links = (edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
                  .persist(StorageLevel.MEMORY_AND_DISK))

    def write_level(level: DataFrame, mode: str = "overwrite") -> None:
        (level.select("node", "parent", "distance").write.mode(mode)
              .option("partitionOverwriteMode", "dynamic").partitionBy("distance").parquet(base))

    write_level(spark.createDataFrame([(source, None, 0)], PATH_SCHEMA), mode="error")
    known = spark.read.parquet(base)
    try:
        for i in range(1, max_hops + 1):
            frontier = known.filter(F.col("distance") == i - 1).select(F.col("node").alias("src"))
            candidates = (frontier.join(links, "src")
                          .groupBy(F.col("dst").alias("node"))
                          .agg(F.min("src").alias("parent")))
            level = (candidates.join(known.select("node"), "node", "left_anti")
                               .withColumn("distance", F.lit(i)))
            write_level(level)
            known = spark.read.parquet(base)
            added = known.filter(F.col("distance") == i)
            if added.isEmpty():
                break
            if target is not None and not added.filter(F.col("node") == target).isEmpty():
                break
    finally:
        links.unpersist()
    return known.select("node", "parent", F.col("distance").cast("int"))


def run_bfs_distances(spark: SparkSession, data_dir: str, source: int = 1, target: int | None = None,
                      max_hops: int = 6, snapshots: str | None = None) -> DataFrame:
    return bfs_distances(graph_edges(load(spark, data_dir)), source, target, max_hops, snapshots)


def snapshot(known: DataFrame, round_no: int) -> DataFrame:
    """The known nodes after round ``round_no`` (read with partition pruning)."""
    return known.filter(F.col("distance") <= round_no)


BFS_DISTANCES_SQL = "WITH RECURSIVE " + _EDGES_SQL + """,
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
reach(node, distance) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT l.dst, r.distance + 1 FROM reach r JOIN links l ON l.src = r.node WHERE r.distance < 6),
dist AS (SELECT node, min(distance) AS distance FROM reach GROUP BY node)
SELECT d.node, (SELECT min(p.node) FROM dist p JOIN links l ON l.src = p.node
                WHERE l.dst = d.node AND p.distance = d.distance - 1) AS parent,
       d.distance::INTEGER AS distance
FROM dist d
"""


def bfs_level_counts(edges: DataFrame, source: int = 1, max_hops: int = 6) -> DataFrame:
    """Number of nodes at each distance 0..max_hops from ``source``."""
    known = bfs_distances(edges, source, None, max_hops)
    return known.groupBy("distance").agg(F.count(F.lit(1)).alias("n_nodes"))


def run_bfs_level_counts(spark: SparkSession, data_dir: str, source: int = 1, max_hops: int = 6) -> DataFrame:
    return bfs_level_counts(graph_edges(load(spark, data_dir)), source, max_hops)


BFS_LEVEL_COUNTS_SQL = "WITH RECURSIVE " + _EDGES_SQL + """,
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
reach(node, distance) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT l.dst, r.distance + 1 FROM reach r JOIN links l ON l.src = r.node WHERE r.distance < 6),
dist AS (SELECT node, min(distance) AS distance FROM reach GROUP BY node)
SELECT distance::INTEGER AS distance, count(*) AS n_nodes FROM dist GROUP BY distance
"""

ROUTE_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("node", T.LongType())])


def shortest_path(edges: DataFrame, source: int, target: int, max_hops: int = 6) -> DataFrame:
    """The route from ``source`` to ``target`` as ``(step, node)``, source at step 0;
    empty when the target is not reached within ``max_hops``.

    The search stops once the target is reached; the route is then followed back from
    the target one parent at a time, each a key lookup returning one row.
    """
    return follow_parents(bfs_distances(edges, source, target, max_hops), target)


def follow_parents(known: DataFrame, target: int) -> DataFrame:
    """The route to ``target`` in the result of a search."""
    route = []
    hit = known.filter(F.col("node") == target).select("parent", "distance").first()
    if hit is not None:
        node, parent, distance = target, hit["parent"], hit["distance"]
        route.append((distance, node))
        while parent is not None:
            node = parent
            row = known.filter(F.col("node") == node).select("parent", "distance").first()
            parent, distance = row["parent"], row["distance"]
            route.append((distance, node))
    return known.sparkSession.createDataFrame(sorted(route), ROUTE_SCHEMA)


def run_shortest_path(spark: SparkSession, data_dir: str, source: int = 1, target: int | None = None,
                      max_hops: int = 6, out: str | None = None) -> DataFrame:
    """With no ``target``, routes to the node that is greatest among the farthest
    reachable ones, which exercises the longest route the data offers."""
    known = bfs_distances(graph_edges(load(spark, data_dir)), source, target, max_hops)
    if target is None:
        target = known.orderBy(F.col("distance").desc(), F.col("node").desc()).select("node").first()["node"]
    route = follow_parents(known, target)
    write = lambda rows, path: sinks.write_lines(rows, path, F.col("node").cast("string"), single_file=True)
    return publish(route, "route", out, write, order=("step",))


# --- connected components ------------------------------------------------------------

def graph_components(lines: DataFrame) -> DataFrame:
    """Weakly connected components: every node (with a line or an incoming edge) and the
    smallest node id of its component."""
    edges = materialize(graph_edges(lines).select(F.col("src").alias("a"), F.col("dst").alias("b")), "component-edges")
    alone = line_nodes(lines).select(F.col("node").alias("a"), F.col("node").alias("b"))
    return connected_components(edges.unionByName(alone))


def run_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_components(load(spark, data_dir))


GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + _EDGES_SQL + """,
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
nodes AS (SELECT src AS node FROM usable WHERE src IS NOT NULL UNION SELECT dst FROM edges),
walk(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT u.b, w.label FROM walk w JOIN und u ON u.a = w.node)
SELECT node, min(label) AS component FROM walk GROUP BY node
"""


# --- importance ------------------------------------------------------------------------

#: Links of a node that are kept in one row.
LINK_ROW = 1000


def page_rank(lines: DataFrame, damping: float = 0.85, error: float = 0.01) -> DataFrame:
    """``node`` and ``rank``: how much of a walk's time is spent at each node, if the walk
    follows a random link with probability ``damping`` and otherwise, or where there is
    none, goes on from any node.

    What any node may follow comes to all nodes alike, so the ranks are in proportion to the
    weights x = T(x), where T gives each node 1 and what its links bring, ``damping`` * x / links.
    A node ``owes`` T(x) - x. In each step, nodes that owe more than a little add it to their
    weight and pass it on; all others wait, so ever fewer links are read and sent along.

    Every rank lies within the relative ``error`` of the exact one. T never falls when x rises. If
    no node owes more than a share s, then x / (1 - s) can only fall and x / (1 + s) can only
    rise under T, so the exact weights lie between them, and the sum of weights too.

    A node's links lie in rows of up to LINK_ROW, so those of a hub can be spread over tasks,
    and what a node receives is added up inside each task first. Each step is stored, and the
    one before it dropped.
    """
    tables = WorkTables(lines.sparkSession, "page-rank")
    edges = tables.store(graph_edges(lines), "edges")
    degrees = edges.groupBy("src").agg(F.count("*").alias("links"))
    part = F.pmod(F.xxhash64("dst"), F.floor(F.col("links") / LINK_ROW) + 1)
    links = tables.store(edges.join(degrees, "src").groupBy("src", "links", part.alias("part")).agg(F.collect_list("dst").alias("to"))
                         .select("src", "links", "to"), "links")
    nodes = tables.store(line_nodes(lines).union(edges.select("src")).union(edges.select("dst")).distinct(), "nodes")
    n, linking = nodes.count(), links.select("src").distinct().count()
    share = error / (2 + error)
    # With this weight for all, what nodes owe adds up to about nothing.
    even = n / (n - damping * linking) if n else 0.0
    weights = tables.store(nodes.select("node", F.lit(even).alias("weight"), F.lit(1 - even).alias("owes"), F.lit(even).alias("passed")), "weights-0")
    tables.drop("edges", "nodes")
    most, step = float("inf"), 0
    while n and most > share:
        passing = weights.filter("passed != 0").select(F.col("node").alias("src"), "passed")
        given = (links.join(passing, "src")
                 .select(F.explode("to").alias("node"), F.lit(None).cast("double").alias("weight"),
                         (damping * F.col("passed") / F.col("links")).alias("owes")))
        both = given.unionByName(weights.select("node", "weight", "owes")).groupBy("node").agg(F.max("weight").alias("weight"), F.sum("owes").alias("owes"))
        passed = F.when(F.abs("owes") > share / 4, F.col("owes")).otherwise(0.0)
        step += 1
        weights = tables.store(both.withColumn("passed", passed).select(
            "node", (F.col("weight") + F.col("passed")).alias("weight"), (F.col("owes") - F.col("passed")).alias("owes"), "passed"), f"weights-{step}")
        tables.drop(f"weights-{step - 1}")
        most = weights.agg(F.max(F.abs(F.col("owes") + F.col("passed")))).first()[0]
    tables.drop("links")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("node", (F.col("weight") / F.lit(total)).alias("rank"))


def run_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank(load(spark, data_dir))
