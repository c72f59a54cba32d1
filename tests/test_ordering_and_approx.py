"""Distributed ranks and running totals, and the approximate queries' stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import global_rank, running_max_before, running_total_before
from vitrine.plans import approx
from vitrine.plans.analytics import WarehouseView, sales_with_days


def test_global_rank_equals_sql_rank(spark):
    df = spark.range(0, 5000).select("id", (F.col("id") * 37 % 101).cast("decimal(20,2)").alias("v"))
    got = global_rank(df, "v", "r", ranges=16).select("id", "r")
    expected = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_running_total_before_equals_one_window(spark):
    df = spark.range(0, 3000).select("id", (F.col("id") % 97 - 40).alias("v"))
    got = running_total_before(df, "v", "v", "before", tiebreak=["id"], ranges=8).select("id", "before")
    w = Window.orderBy(F.col("v").desc(), "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("before"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_running_max_before_is_strict(spark):
    rows = [("2024-01-01 00:10:00", 5), ("2024-01-01 00:10:00", 9), ("2024-01-01 00:20:00", 1), ("2024-01-01 03:00:00", 2)]
    df = spark.createDataFrame(rows, "t string, v int").select(F.col("t").cast("timestamp_ntz").alias("t"), "v")
    got = sorted((r.v, r.m) for r in running_max_before(df, "t", "v", "m").collect())
    assert got == [(1, 9), (2, 9), (5, None), (9, None)]


def test_approximate_queries_meet_their_bounds(spark, sf001):
    w = WarehouseView(spark, sf001)
    lines, cal = w.sales(), None
    exact = (
        sales_with_days(lines).withColumn("month", F.trunc("day", "month"))
        .groupBy("store_id", "month").agg(F.count_distinct("customer_id").alias("n"))
    )
    est = approx.build_approx_distinct_buyers(lines, cal)
    for r in exact.join(est, ["store_id", "month"]).collect():
        if r.n <= 100:
            assert r.buyers_estimate == r.n
        else:
            assert abs(r.buyers_estimate - r.n) <= 0.05 * r.n

    tickets = lines.groupBy("store_id", "sale_id").agg(F.sum("revenue").alias("value")).collect()
    by_store = {}
    for t in tickets:
        by_store.setdefault(t.store_id, []).append(t.value)
    for r in approx.build_approx_ticket_quantiles(lines).collect():
        values = sorted(by_store[r.store_id])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0 if n <= 100 else 1)

    units = lines.where("quantity > 0").groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()
    total = sum(r.u for r in units)
    heavy = {r.product_id: r.units_estimate for r in approx.build_approx_heavy_products(lines).collect()}
    for r in units:
        if r.u > 0.011 * total:
            assert r.product_id in heavy
        if r.u < 0.009 * total:
            assert r.product_id not in heavy
        if r.product_id in heavy:
            assert abs(heavy[r.product_id] - r.u) <= 0.001 * total
