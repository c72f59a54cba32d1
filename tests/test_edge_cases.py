"""Hand-made cases at the edges of the landing, money, session and nightly rules."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

import builders as b
from vitrine.functions.money import rounded_ratio
from vitrine.plans import pipeline
from vitrine.session import scratch_dir
from vitrine.sources.payloads import with_shape


def test_ratios_of_very_large_amounts(spark):
    rows = [(9 * 10**18, 3 * 10**18), (-(10**17), 10**17), (1, 3), (5, 0), (9 * 10**18, 1)]
    df = spark.createDataFrame(rows, "n long, d long").select(rounded_ratio("n", "d", 100).alias("r"))
    assert [r.r for r in df.collect()] == [D("3.00"), D("-1.00"), D("0.33"), None, None]


def test_text_after_the_json_value_is_refused(spark):
    # Bodies made up for the test.
    bodies = ['[{"id": 1}] trailing', '{"a":[1]} {"b":[2]}', ' [{"id": 1}] ', '[{"id": 1}]], [[2]', '[{"id": 1}]} {"x": 1']
    got = with_shape(spark.createDataFrame([(x,) for x in bodies], "body string")).select("is_valid").collect()
    assert [r.is_valid for r in got] == [False, False, True, False, False]


def test_second_night_replaces_tables_and_a_failure_keeps_them(spark):
    root = scratch_dir(spark, "two-nights")
    nights = [dt.datetime(2025, 6, 29), dt.datetime(2025, 6, 30), dt.datetime(2025, 7, 1)]
    build = lambda n: [("t", lambda: spark.range(n))]
    assert pipeline.run_tables(spark, root, nights[0], "silver", build(3))[0][2] == 3
    assert pipeline.run_tables(spark, root, nights[1], "silver", build(5))[0][2] == 5
    assert pipeline.run_tables(spark, root, nights[1], "silver", build(9))[0][2] == 5  # already done in this run
    broken = [("t", lambda: spark.range(4).select(F.raise_error(F.lit("made-up failure")).alias("id")))]
    assert pipeline.run_tables(spark, root, nights[2], "silver", broken)[0][3] == "failed"
    twice = [("fact_stock", lambda: spark.range(4).selectExpr("id % 2 AS stock_id"))]
    assert pipeline.run_tables(spark, root, nights[2], "silver", twice, pipeline.repeated_key)[0][4] == "fact_stock: 2 repeated values of (stock_id)"
    assert pipeline.read_silver(spark, root, "t").count() == 5


def test_an_oversized_sale_does_not_stop_the_others(spark):
    from vitrine.plans import warehouse

    big = [(n, "2024-01-05", None, None, 1, 7, "completed", [b.item(4107, units, 100.0, 100.0 * units)], b.T0)
           for n, units in ((10, 10_000_000), (11, 2_000_000_000))]
    sales = b.checkouts(spark).union(spark.createDataFrame(big, b.CHECKOUTS))
    checked = warehouse.checked_sale_lines(sales, b.catalog(spark), b.shops(spark), b.shoppers(spark), None)
    reasons = {r.sale_id: r.reasons for r in checked.where("sale_id in (1, 10, 11) and line_no = 1").collect()}
    assert reasons[1] == [] and reasons[10] == ["margin_overflow", "money_overflow"] and reasons[11] == ["money_overflow"]
