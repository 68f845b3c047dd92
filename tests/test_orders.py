"""Order lookups, the denormalized table, its refresh, and the plans that matter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import orders as O


def _tables(spark, part_names=("nut", "bolt")):
    orders = spark.createDataFrame(
        [(1, 7, "O", 10.5, dt.datetime(1996, 1, 2), "1-URGENT"), (2, 8, "F", 3.0, dt.datetime(1996, 1, 3), "2-HIGH")],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string")
    lineitem = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 10, 3), (1, None, 4), (1, 99, 5)],
                                     "l_orderkey bigint, l_partkey bigint, l_linenumber int")
    part = spark.createDataFrame([(10, part_names[0]), (11, part_names[1])], "p_partkey bigint, p_name string")
    return orders, lineitem, part


def test_order_parts_hand_case(spark):
    result = O.order_parts(*_tables(spark), keys=[1, 2, 3])
    assert [r.line for r in O.format_order_lines(result).collect()] == ["Order #1 $10.50: bolt, nut"]
    assert O.order_parts(*_tables(spark), keys=[]).count() == 0


def test_denormalized_lookup_equals_join(spark, tmp_out):
    tables = _tables(spark)
    O.store_orders_parts(O.orders_denormalize(*tables), f"{tmp_out}/op")
    stored = spark.read.parquet(f"{tmp_out}/op")
    assert [tuple(r) for r in O.order_parts_denorm(stored, [1, 2]).collect()] == \
        [tuple(r) for r in O.order_parts(*tables, keys=[1, 2]).collect()]


def test_refresh_after_rename_equals_rebuild(spark, tmp_out):
    old = _tables(spark)
    O.store_orders_parts(O.orders_denormalize(*old), f"{tmp_out}/stored")
    cur = _tables(spark, part_names=("washer", "bolt"))
    none = spark.createDataFrame([], "orderkey bigint")
    changed_parts = spark.createDataFrame([(10,)], "partkey bigint")
    refreshed = O.run_orders_parts_refresh(f"{tmp_out}/stored", *cur, none, changed_parts, none, out=f"{tmp_out}/new")
    assert [r.part_names for r in refreshed.collect()] == [["bolt", "washer"]]


def test_refresh_equals_rebuild_on_table(spark, small_dir, tmp_out):
    orders, lineitem, part = O.load(spark, small_dir)
    old_part = part.withColumn("p_name", F.when(F.col("p_partkey") < 50, F.lit("renamed")).otherwise(F.col("p_name")))
    old_orders = orders.withColumn("o_totalprice", F.col("o_totalprice") + F.when(F.col("o_custkey") == 1, 5).otherwise(0))
    O.store_orders_parts(O.orders_denormalize(old_orders, lineitem, old_part), f"{tmp_out}/stored")
    changed_orders = orders.filter(F.col("o_custkey") == 1).select(F.col("o_orderkey").alias("orderkey"))
    changed_parts = part.filter(F.col("p_partkey") < 50).select(F.col("p_partkey").alias("partkey"))
    none = spark.createDataFrame([], "orderkey bigint")
    refreshed = O.run_orders_parts_refresh(f"{tmp_out}/stored", orders, lineitem, part, changed_orders,
                                           changed_parts, none, out=f"{tmp_out}/new")
    rebuilt = O.orders_denormalize(orders, lineitem, part)
    assert sorted(map(str, refreshed.collect())) == sorted(map(str, rebuilt.collect()))


def test_key_filter_reaches_both_scans(spark, small_dir):
    plan = O.order_parts(*O.load(spark, small_dir), keys=[1, 2, 3])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(o_orderkey, [1,2,3])" in plan
    assert "PushedFilters: [In(l_orderkey, [1,2,3])" in plan


def test_denormalized_lookup_has_no_join(spark, small_dir, tmp_out):
    O.store_orders_parts(O.orders_denormalize(*O.load(spark, small_dir)), f"{tmp_out}/op")
    plan = O.order_parts_denorm(spark.read.parquet(f"{tmp_out}/op"), [1, 2])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "In(o_orderkey" in plan


def test_part_names_are_gathered_by_tasks_of_few_items(spark, monkeypatch):
    monkeypatch.setattr(O, "TASK_ITEMS", 10)
    orders = spark.range(400).select(F.col("id").alias("o_orderkey"))
    lineitem = spark.range(400).select(F.col("id").alias("l_orderkey"), (F.col("id") % 2).alias("l_partkey"))
    part = spark.createDataFrame([(0, "nut"), (1, "bolt")], "p_partkey bigint, p_name string")
    named = O.named_items(orders, lineitem, part)
    sizes = named.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 400
    assert len(sizes) > 20
