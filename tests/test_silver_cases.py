"""Hand-worked cases for the sales and stock facts and the views over them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

import builders as b
from vitrine.functions import calendar_columns
from vitrine.plans import analytics, silver
from vitrine.plans.warehouse import replay_dim_product, replay_dim_store


def _lines(spark, basis):
    lines = silver.sale_lines(b.checkouts(spark), b.catalog(spark), cost_basis=basis)
    return {(r.sale_id, r.line_no): r for r in lines.collect()}


def test_sales_lines_with_item_total_as_cost(spark):
    got = _lines(spark, "item_total")
    assert (got[(1, 1)].revenue, got[(1, 1)].cost, got[(1, 1)].profit, got[(1, 1)].margin) == (D("200.00"), D("400.00"), D("-200.00"), -1.0)
    assert (got[(1, 2)].unit_price, got[(1, 2)].cost, got[(1, 2)].margin) == (D("140.00"), D("63.00"), 0.55)
    assert (got[(2, 1)].cost, got[(2, 1)].profit, got[(2, 1)].margin) == (D("1620.00"), D("-1080.00"), -2.0)
    empty = got[(3, None)]
    assert empty.product_id is None and empty.revenue is None
    bad = got[(4, 1)]
    assert bad.date_key is None and bad.revenue == D("0.00") and bad.margin is None


def test_sales_lines_with_product_cost(spark):
    got = _lines(spark, "product_cost")
    assert (got[(1, 1)].cost, got[(1, 1)].profit, got[(1, 1)].margin) == (D("64.00"), D("136.00"), 0.68)
    assert (got[(2, 1)].cost, got[(2, 1)].profit) == (D("351.00"), D("189.00"))
    assert round(got[(2, 1)].margin, 4) == 0.35
    assert got[(4, 1)].cost is None


def test_weekly_sales_and_growth_on_product_cost(spark):
    lines = silver.sale_lines(b.checkouts(spark), b.catalog(spark), cost_basis="product_cost").where(
        F.col("date_key").isNotNull() & F.col("_known_product")
    )
    lines = lines.withColumn("margin", F.round(F.col("margin") * 100, 2).cast("decimal(5,2)"))
    days = F.sequence(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 31)))
    cal = spark.range(1).select(F.explode(days).alias("d")).select(*calendar_columns("d"))
    weekly = analytics.build_weekly_sales(lines, cal).orderBy("week_start").collect()
    assert [(w.week, w.line_count, w.quantity, w.revenue, w.profit) for w in weekly] == [
        (1, 2, 3, D("340.00"), D("213.00")),
        (2, 1, 3, D("540.00"), D("189.00")),
    ]
    growth = analytics.build_sales_growth(analytics.build_weekly_sales(lines, cal)).orderBy("week_start").collect()
    assert [g.growth_percent for g in growth] == [None, D("58.82")]


def test_stock_fact_movements_and_values(spark):
    rows = silver.build_fact_stock(b.stock(spark), b.catalog(spark)).orderBy("stock_id").collect()
    got = [(r.opening_qty, r.closing_qty, r.inflow, r.outflow, r.opening_value, r.closing_value) for r in rows]
    assert got == [
        (0, 10, 0, 0, D("0.00"), D("320.00")),
        (10, 4, 0, 6, D("320.00"), D("128.00")),
        (4, 9, 5, 0, D("128.00"), D("288.00")),
        (0, 2, 0, 0, D("0.00"), D("126.00")),
        (2, 0, 0, 2, D("126.00"), D("0.00")),
    ]


def test_current_stock_value_keeps_latest_day_then_positive(spark):
    fact = silver.build_fact_stock(b.stock(spark), b.catalog(spark))
    out = analytics.build_current_stock_value(
        fact, replay_dim_store(b.shops(spark)), replay_dim_product(b.catalog(spark), b.groups(spark))
    ).collect()
    assert [(r.store_id, r.product_id, r.quantity, r.stock_value, r.potential_revenue, r.potential_profit) for r in out] == [
        (1, 4107, 9, D("288.00"), D("720.00"), D("432.00"))
    ]


def test_optional_inputs_and_units(spark):
    no_groups = silver.build_dim_product(b.catalog(spark)).collect()
    assert all(r.category_name is None for r in no_groups) and len(no_groups) == 3
    lines = {(r.sale_id, r.line_no): r for r in silver.sale_lines(b.checkouts(spark), None).collect()}
    assert lines[(1, 2)].unit_price is None and lines[(1, 1)].revenue == D("200.00")
    pct = {(r.sale_id, r.line_no): r for r in silver.sale_lines(b.checkouts(spark), b.catalog(spark), margin_unit="percent").collect()}
    assert pct[(1, 2)].margin == 55.0
    costless = silver.stock_series(silver.current_readings(b.stock(spark)), None).collect()
    assert all(r.closing_value == D("0.00") for r in costless)


def test_iso_week_year_keeps_weeks_whole(spark):
    # Made-up lines on 2024-12-30 (ISO week 1 of 2025) and 2025-01-02.
    rows = [(1, 1, 20241230, 1, 7, 101, 1, D("10.00"), D("1.00"), D("0.10")), (2, 1, 20250102, 1, 7, 101, 1, D("20.00"), D("2.00"), D("0.10"))]
    schema = "sale_id long, line_no int, date_key int, store_id long, customer_id long, product_id long, quantity int, revenue decimal(10,2), profit decimal(10,2), margin decimal(5,2)"
    lines = spark.createDataFrame(rows, schema).withColumn("cost", F.col("revenue") - F.col("profit"))
    calendar_years = analytics.build_weekly_sales(lines).collect()
    iso_years = analytics.build_weekly_sales(lines, week_year="iso").collect()
    assert sorted((r.year, r.week) for r in calendar_years) == [(2024, 1), (2025, 1)]
    assert [(r.year, r.week, r.line_count) for r in iso_years] == [(2025, 1, 2)]


def test_silver_tables_by_name(spark, sf0001):
    from vitrine.plans import pipeline
    from vitrine.session import scratch_dir

    root = scratch_dir(spark, "silver-test")
    run = dt.datetime(2025, 6, 30)
    assert pipeline.read_silver(spark, root, "dim_store") is None
    stores = pipeline.build_silver_table(spark, sf0001, root, "dim_store", run)
    assert stores.count() == pipeline.read_silver(spark, root, "dim_store", required=True).count()
    try:
        pipeline.build_silver_table(spark, sf0001, root, "dim_weather", run)
        raise AssertionError("unknown table accepted")
    except ValueError:
        pass
