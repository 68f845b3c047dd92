"""Jobs over orders, line items and parts: part-name lookups by order key, a
denormalized orders-with-part-names table, its incremental refresh and part counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cooccurrence import shared_member_counts
from quarry.operators.materialize import materialize, publish
from quarry.session import new_work_path
from quarry.sources import sinks
from quarry.sources.readers import read_store, read_table

ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]

Keys = Sequence[int] | DataFrame


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, lineitem, part) of ``data_dir``."""
    return (read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem"),
            read_table(spark, data_dir, "part"))


def _keep_keys(df: DataFrame, column: str, keys: Keys | None) -> DataFrame:
    """Rows whose ``column`` is in ``keys``: a list becomes an ``IN`` filter that reaches
    the Parquet scan; a DataFrame of keys (column ``orderkey``) becomes a semi-join."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col("orderkey").alias(column)).distinct(), column, "left_semi")
    return df.filter(F.col(column).isin(list(keys)))


def part_names_by_order(lineitem: DataFrame, part: DataFrame, keys: Keys | None = None) -> DataFrame:
    """``(orderkey, part_names)``: the sorted distinct non-null part names of every order
    with at least one line item whose part exists. Repeated line items change nothing.
    The key filter is applied to the line items before the join."""
    items = _keep_keys(lineitem.select("l_orderkey", "l_partkey"), "l_orderkey", keys)
    names = items.join(part.select("p_partkey", "p_name"), items["l_partkey"] == part["p_partkey"])
    return (names.groupBy(F.col("l_orderkey").alias("orderkey"))
                 .agg(F.sort_array(F.collect_set("p_name")).alias("part_names")))


def order_parts(orders: DataFrame, lineitem: DataFrame, part: DataFrame, keys: Keys | None = None) -> DataFrame:
    """For the given order keys, or all: each order's total price and part names, by key."""
    chosen = _keep_keys(orders.select("o_orderkey", "o_totalprice"), "o_orderkey", keys)
    names = part_names_by_order(lineitem, part, keys)
    return (chosen.join(names, chosen["o_orderkey"] == names["orderkey"])
                  .select("orderkey", F.col("o_totalprice").alias("totalprice"), "part_names")
                  .orderBy("orderkey"))


def format_order_lines(result: DataFrame) -> DataFrame:
    """Lines 'Order #k $price: name, name' with the price to two decimals."""
    return result.select(F.format_string("Order #%d $%.2f: %s", "orderkey", "totalprice",
                                         F.array_join("part_names", ", ")).alias("line"))


def _with_lines(result: DataFrame, out: str | None) -> DataFrame:
    """The result, after it was written as order lines."""
    write = lambda rows, path: sinks.write_lines(format_order_lines(rows), path)
    return publish(result, "order-parts", out, write, order=("orderkey",))


def run_order_parts(spark: SparkSession, data_dir: str, keys: Keys | None = None,
                    out: str | None = None) -> DataFrame:
    """Looks up ``keys`` (every order of the table when none are given)."""
    return _with_lines(order_parts(*load(spark, data_dir), keys), out)


ORDER_PARTS_SQL = """
SELECT o.o_orderkey AS orderkey, o.o_totalprice AS totalprice,
       list_sort(list_distinct(list(p.p_name))) AS part_names
FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey JOIN part p ON p.p_partkey = l.l_partkey
GROUP BY 1, 2
"""


def orders_denormalize(orders: DataFrame, lineitem: DataFrame, part: DataFrame,
                       keys: Keys | None = None) -> DataFrame:
    """Every order that has parts, all its columns plus ``part_names``. The aggregate is
    already partitioned by order key, so joining it to the orders shuffles only them."""
    names = part_names_by_order(lineitem, part, keys)
    chosen = _keep_keys(orders, "o_orderkey", keys)
    return (chosen.join(names, chosen["o_orderkey"] == names["orderkey"])
                  .select(*[chosen[c] for c in chosen.columns], "part_names"))


def store_orders_parts(table: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                       options: dict | None = None) -> None:
    """Write the denormalized table keyed (range-partitioned and sorted) by order key,
    replacing previous contents by default."""
    sinks.write_table(table, path, keys=["o_orderkey"], mode=mode, fmt=fmt, options=options)


def run_orders_denormalize(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or new_work_path(spark, "orders-parts")
    store_orders_parts(orders_denormalize(*load(spark, data_dir)), out)
    return read_store(spark, out)


ORDERS_DENORMALIZE_SQL = """
WITH n AS (
  SELECT l.l_orderkey AS k, list_sort(list_distinct(list(p.p_name))) AS part_names
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey GROUP BY 1)
SELECT o.*, n.part_names FROM orders o JOIN n ON n.k = o.o_orderkey
"""


def order_parts_denorm(orders_parts: DataFrame, keys: Keys | None = None) -> DataFrame:
    """The order-parts lookup answered from the denormalized table with no join: a key
    list is pushed into the scan as an ``IN`` filter."""
    chosen = _keep_keys(orders_parts, "o_orderkey", keys)
    return (chosen.select(F.col("o_orderkey").alias("orderkey"), F.col("o_totalprice").alias("totalprice"),
                          "part_names")
                  .orderBy("orderkey"))


def run_order_parts_denorm(spark: SparkSession, data_dir: str, keys: Keys | None = None,
                           table: str | None = None, out: str | None = None) -> DataFrame:
    """Reads the denormalized table (built first when no ``table`` is given)."""
    stored = read_store(spark, table) if table else run_orders_denormalize(spark, data_dir)
    return _with_lines(order_parts_denorm(stored, keys), out)


def orders_parts_refresh(stored: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame,
                         changed_orders: DataFrame, changed_parts: DataFrame,
                         changed_lineitem_orders: DataFrame) -> DataFrame:
    """The denormalized table brought up to date with the current base tables.

    Changes flow one way, from the base tables to the derived one. An order is affected
    when it was inserted, updated or deleted (``changed_orders``, column ``orderkey``),
    when one of its line items changed (``changed_lineitem_orders``, column
    ``orderkey``), or when it references a changed part (``changed_parts``, column
    ``partkey``), found through the current line items. Only affected orders are
    recomputed; all other stored rows are kept as they are. The result must be written
    to a new location, not over ``stored``.
    """
    via_parts = (lineitem.select(F.col("l_orderkey").alias("orderkey"), F.col("l_partkey").alias("partkey"))
                 .join(changed_parts.select("partkey").distinct(), "partkey", "left_semi")
                 .select("orderkey"))
    affected = (changed_orders.select("orderkey").unionByName(changed_lineitem_orders.select("orderkey"))
                .unionByName(via_parts).distinct())
    kept = stored.join(affected.withColumnRenamed("orderkey", "o_orderkey"), "o_orderkey", "left_anti")
    rebuilt = orders_denormalize(orders, lineitem, part, keys=affected)
    return kept.unionByName(rebuilt.select(*stored.columns))


def run_orders_parts_refresh(stored_path: str, orders: DataFrame, lineitem: DataFrame, part: DataFrame,
                             changed_orders: DataFrame, changed_parts: DataFrame,
                             changed_lineitem_orders: DataFrame, out: str) -> DataFrame:
    """Refresh the table at ``stored_path`` into the new location ``out``."""
    spark = orders.sparkSession
    if out.rstrip("/") == stored_path.rstrip("/"):
        raise ValueError("the refreshed table must be written to a new location")
    refreshed = orders_parts_refresh(read_store(spark, stored_path), orders, lineitem, part,
                                     changed_orders, changed_parts, changed_lineitem_orders)
    store_orders_parts(refreshed, out)
    return read_store(spark, out)


#: Line items whose part names one task gathers.
TASK_ITEMS = 500_000


def named_items(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``(l_orderkey, p_name)``: the distinct part names of each order present in ``orders``.

    Short names are small in a shuffle and large in memory, so items are dealt out to tasks by
    their number, not by their size. Spark would move a semi-join ahead of that; rows that an
    inner join repeats are dropped with all others."""
    spark = lineitem.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lineitem.count() // TASK_ITEMS + 1)
    named = part.select("p_partkey", "p_name").filter(F.col("p_name").isNotNull())
    items = lineitem.select("l_orderkey", "l_partkey").join(named, F.col("l_partkey") == F.col("p_partkey"))
    return (items.select("l_orderkey", "p_name").repartition(tasks, "l_orderkey")
                 .join(orders.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey")
                 .distinct())


def part_order_counts(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """How many distinct orders (present in ``orders``) contain each part name."""
    names = named_items(orders, lineitem, part)
    return names.groupBy(F.col("p_name").alias("part_name")).agg(F.count(F.lit(1)).alias("n_orders"))


def run_part_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_order_counts(*load(spark, data_dir))


PART_ORDER_COUNTS_SQL = """
SELECT p.p_name AS part_name, count(DISTINCT o.o_orderkey) AS n_orders
FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey JOIN part p ON p.p_partkey = l.l_partkey
WHERE p.p_name IS NOT NULL GROUP BY 1
"""


def parts_ordered_together(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Pairs of part names (a < b) that occur in the same order, with the number of such orders
    and the ``lift``: how many times more often than if parts were ordered independently."""
    baskets = materialize(named_items(orders, lineitem, part), "order-baskets")
    n_baskets = baskets.select("l_orderkey").distinct().count()
    counts = baskets.groupBy("p_name").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared_member_counts(baskets, "p_name", "l_orderkey", repeated=False)
    first = counts.select(F.col("p_name").alias("group_a"), F.col("n").alias("a"))
    second = counts.select(F.col("p_name").alias("group_b"), F.col("n").alias("b"))
    lift = F.col("shared").cast("double") * n_baskets / (F.col("a").cast("double") * F.col("b"))
    return (pairs.join(first, "group_a").join(second, "group_b")
                 .select(F.col("group_a").alias("part_a"), F.col("group_b").alias("part_b"),
                         F.col("shared").alias("n_orders"), lift.alias("lift")))


def run_parts_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts_ordered_together(*load(spark, data_dir))


PARTS_ORDERED_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT o.o_orderkey AS k, p.p_name AS name
  FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey JOIN part p ON p.p_partkey = l.l_partkey
  WHERE p.p_name IS NOT NULL),
c AS (SELECT name, count(*) AS n FROM b GROUP BY name),
t AS (SELECT x.name AS part_a, y.name AS part_b, count(*) AS n_orders
      FROM b x JOIN b y ON x.k = y.k AND x.name < y.name GROUP BY 1, 2)
SELECT part_a, part_b, n_orders,
       n_orders::DOUBLE * (SELECT count(DISTINCT k) FROM b) / (ca.n::DOUBLE * cb.n) AS lift
FROM t JOIN c ca ON ca.name = part_a JOIN c cb ON cb.name = part_b
"""
