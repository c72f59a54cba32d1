"""Analytic views over the warehouse: sales by week, store, product, category and customer.

Every view starts from the warehouse sales fact as the nightly loads leave it
(``warehouse_sales``), joined to the calendar and dimensions. Aggregations are
partial-then-final hash aggregates; the dimension tables are small enough for
Spark to broadcast by its own size estimate. Windows without a partition run
only over already-aggregated rows bounded by the calendar (weeks, days); ranks
over growing entities use ``vitrine.operators.ordering``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.money import money, rounded_ratio, to_cents
from vitrine.functions.text import normalize_status
from vitrine.functions.timestamps import calendar_columns, parse_iso_date, week_start
from vitrine.operators.ordering import global_rank, running_total_before
from vitrine.operators.versions import keep_top, latest_catalog
from vitrine.operators.items import explode_items
from vitrine.plans.silver import build_fact_sales, build_fact_stock, current_sales
from vitrine.plans.warehouse import (
    replay_dim_customer,
    replay_dim_product,
    replay_dim_store,
    warehouse_sales,
    warehouse_stock,
)
from vitrine.sources.raw import RawTables

DEFAULT_AS_OF = dt.date(2025, 6, 30)

CALENDAR_NAMES = ["date_key", "full_date", "year", "quarter", "month", "week", "day", "weekday", "is_weekend"]

WEEKLY_COLUMNS = [
    "year", "week", "week_start", "line_count", "quantity", "revenue", "cost", "profit", "avg_margin",
    "prev_revenue", "prev_profit",
]


def sales_with_days(lines: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Warehouse lines with their calendar day.

    With a calendar table, an inner join on ``date_key``. Without one, the
    day's columns are derived from ``date_key`` by the same rules that build
    the calendar; warehouse lines only ever carry keys of calendar days, so
    both give the same rows, and deriving saves recomputing the calendar.
    """
    if calendar is not None:
        cal = calendar.select("date_key", F.col("full_date").alias("day"), "year", "week", "weekday", "is_weekend")
        return lines.join(cal, "date_key")
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    parts = {c: col for c, col in zip(CALENDAR_NAMES, calendar_columns(day))}
    return lines.where(F.col("date_key").isNotNull()).withColumns(
        {"day": day, **{c: parts[c] for c in ("year", "week", "weekday", "is_weekend")}}
    )


def _mean_margin():
    return rounded_ratio(F.sum(to_cents("margin")), F.count("margin"), 1, precision=7)


# ----------------------------------------------------------------------------
# Weekly views
# ----------------------------------------------------------------------------

def build_weekly_sales(lines: DataFrame, calendar: DataFrame | None = None, week_year: str = "calendar") -> DataFrame:
    """Per (year, ISO week, Monday): totals, mean margin and the previous selling week.

    By default the year is the calendar year of the day, as the operational
    reports have it, so a week across New Year splits in two and a (year,
    week) pair can carry two week starts; the week start breaks those ties.
    ``week_year="iso"`` uses the ISO week-numbering year instead, so every
    week is whole. The lag runs over one row per selling week.
    """
    d = sales_with_days(lines, calendar).withColumn("week_start", week_start("day"))
    if week_year == "iso":
        d = d.withColumn("year", F.expr("extract(YEAROFWEEK FROM day)").cast("int"))
    elif week_year != "calendar":
        raise ValueError(f"unknown week_year {week_year!r}")
    g = d.groupBy("year", "week", "week_start").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("cost").cast("decimal(20,2)").alias("cost"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
        _mean_margin().alias("avg_margin"),
    )
    w = Window.orderBy("year", "week", "week_start")
    return g.select(
        *WEEKLY_COLUMNS[:9],
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lag("profit").over(w).alias("prev_profit"),
    )


def _newest_first(df: DataFrame) -> DataFrame:
    """Descending sorts put nulls first, as the warehouse database orders them."""
    return df.orderBy(*[F.col(c).desc_nulls_first() for c in ("year", "week", "week_start")])


def build_sales_growth(weekly: DataFrame) -> DataFrame:
    growth = rounded_ratio(
        to_cents(F.col("revenue") - F.col("prev_revenue")), to_cents("prev_revenue"), 10000, precision=20
    )
    return weekly.select(
        "year", "week", "week_start", "revenue", "profit", "prev_revenue", "prev_profit",
        growth.alias("growth_percent"),
    )


def build_last_n_weeks(weekly: DataFrame, n: int = 8) -> DataFrame:
    """The n selling weeks with the latest start (lags computed over all weeks)."""
    return weekly.orderBy(F.col("week_start").desc(), F.col("year").desc()).limit(n)


def build_sales_year_over_year(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per true ISO week against the same ISO week of the previous ISO year."""
    d = sales_with_days(lines, calendar)
    g = d.groupBy(
        F.expr("extract(YEAROFWEEK FROM day)").cast("int").alias("iso_year"),
        F.col("week").alias("iso_week"),
    ).agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    prior = g.select(
        (F.col("iso_year") + 1).alias("iso_year"), "iso_week", F.col("revenue").alias("revenue_prior_year")
    )
    j = g.join(prior, ["iso_year", "iso_week"], "left")
    yoy = rounded_ratio(
        to_cents(F.col("revenue") - F.col("revenue_prior_year")), to_cents("revenue_prior_year"), 10000, 20
    )
    return j.select("iso_year", "iso_week", "revenue", "revenue_prior_year", yoy.alias("yoy_percent"))


# ----------------------------------------------------------------------------
# Stores, products, categories, customers
# ----------------------------------------------------------------------------

def build_store_performance(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate first, then attach names: the join sees one row per store."""
    s = stores.select("store_sk", "store_id", "store_name")
    g = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
        _mean_margin().alias("avg_margin"),
    ).join(s, "store_id")
    return g.select(
        "store_sk", "store_id", "store_name", "line_count", "revenue", "profit", "avg_margin"
    ).orderBy(F.col("revenue").desc_nulls_first())


def build_top_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("product_id", "category_name")
    g = product_totals(lines).join(p, "product_id").groupBy("category_name").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
    )
    return g.orderBy(F.col("quantity").desc_nulls_first())


def product_totals(lines: DataFrame, *within: str) -> DataFrame:
    """Totals per product, or per product and the columns of ``within``."""
    return lines.groupBy(*within, "product_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
        F.count(F.lit(1)).alias("line_count"),
    )


def build_top_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate first, then attach names: the join sees one row per product."""
    p = products.select("product_sk", "product_id", "product_name", "category_name")
    g = product_totals(lines).join(p, "product_id")
    return g.select(
        "product_sk", "product_id", "product_name", "category_name", "quantity", "revenue", "profit", "line_count"
    ).orderBy(F.col("quantity").desc_nulls_first())


def build_top_products_recent(
    lines: DataFrame, calendar: DataFrame, products: DataFrame, as_of: dt.date = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """Top k products by units sold on or after ``as_of`` minus 30 days (no upper bound)."""
    d = sales_with_days(lines, calendar).where(F.col("day") >= F.date_sub(F.lit(as_of), 30))
    g = d.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    top = g.orderBy(F.col("quantity").desc(), F.col("product_id")).limit(k)
    names = products.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select("product_id", "product_name", "quantity", "revenue").orderBy(
        F.col("quantity").desc(), "product_id"
    )


def build_monthly_store_sales(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (store, month) totals and the store's revenue rank within the month."""
    d = sales_with_days(lines, calendar).withColumn("month", F.trunc("day", "month"))
    g = d.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sale_id").alias("sale_count"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    return g.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def build_sales_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Store × category totals with per-store, per-category and grand subtotals.

    ``grouping()`` flags tell a subtotal row from a real null category.
    """
    p = products.select("product_id", "category_name")
    g = product_totals(lines, "store_id").join(p, "product_id").cube("store_id", "category_name").agg(
        F.grouping("store_id").alias("_gs"),
        F.grouping("category_name").alias("_gc"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
    )
    return g.select(
        "store_id", "category_name", (F.col("_gs") == 1).alias("all_stores"), (F.col("_gc") == 1).alias("all_categories"),
        "quantity", "revenue", "profit",
    )


def build_customer_type_mix(lines: DataFrame, customers: DataFrame) -> DataFrame:
    c = customers.select("customer_id", "customer_type")
    totals = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    g = totals.join(c, "customer_id").groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    # At most three types: the total over them is a window over three rows.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    share = rounded_ratio(to_cents("revenue"), to_cents(total), 10000, precision=12)
    return g.withColumn("revenue_share_percent", share)


def build_customer_revenue(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    d = sales_with_days(lines, calendar)
    g = d.groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("sale_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return global_rank(g, "revenue", "revenue_rank")


def build_basket_metrics(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("store_id").agg(
        F.count_distinct("sale_id").alias("sale_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").alias("_revenue"),
    )
    n = F.col("sale_count").cast("double")
    return g.select(
        "store_id", "sale_count", "line_count", "quantity",
        (F.col("line_count") / n).alias("lines_per_sale"),
        (F.col("quantity") / n).alias("units_per_sale"),
        (F.col("_revenue").cast("double") / n).alias("avg_ticket"),
    )


def build_weekday_sales(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    d = sales_with_days(lines, calendar)
    g = d.groupBy("weekday", "is_weekend").agg(
        F.count_distinct("day").alias("days"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    return g.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days")).orderBy("weekday")


def build_product_abc_classes(lines: DataFrame) -> DataFrame:
    """A/B/C classes by the share of revenue of the products ranked before each product."""
    g = lines.groupBy("product_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    before = running_total_before(g, "revenue", "revenue", "_before", tiebreak=["product_id"])
    total = before.agg(F.sum("revenue").alias("_total")).withColumn("_g", F.lit(0))
    j = before.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g")
    share_before = F.col("_before").cast("double") / F.col("_total").cast("double")
    share_own = F.col("revenue").cast("double") / F.col("_total").cast("double")
    cls = F.when(share_before < 0.80, "A").when(share_before < 0.95, "B").otherwise("C")
    return j.select("product_id", "revenue", (share_before + share_own).alias("cumulative_share"), cls.alias("abc_class"))


def build_moving_average_daily_revenue(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store and selling day: revenue and the trailing 7-calendar-day mean (missing days as 0)."""
    d = sales_with_days(lines, calendar)
    g = d.groupBy("store_id", "day").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    w = Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return g.withColumn("avg_7d", F.sum(F.col("revenue").cast("double")).over(w) / 7.0)


def build_customer_cohort_retention(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    d = sales_with_days(lines, calendar).select("customer_id", F.trunc("day", "month").alias("month"))
    active = d.distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    g = j.groupBy("cohort_month", "months_since").agg(F.count_distinct("customer_id").alias("active"))
    return g.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


# ----------------------------------------------------------------------------
# Stock views
# ----------------------------------------------------------------------------

def latest_stock(stock_fact: DataFrame) -> DataFrame:
    """Rows on each (store, product)'s latest day (ties all kept), then only positive stock."""
    latest = keep_top(stock_fact, ["store_id", "product_id"], [F.col("date_key").desc()], ties=True)
    return latest.where(F.col("closing_qty") > 0)


def build_current_stock_value(stock_fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    s = stores.select("store_id", "store_sk", "store_name")
    p = products.select("product_id", "product_sk", "product_name", "category_name", "sale_price")
    j = latest_stock(stock_fact).join(s, "store_id").join(p, "product_id")
    potential = money(F.col("sale_price") * F.col("closing_qty"))
    value = F.col("closing_value").cast("decimal(20,2)")
    return j.select(
        "stock_id", "store_sk", "store_name", "product_sk", "product_name", "category_name",
        F.col("closing_qty").alias("quantity"), value.alias("stock_value"), potential.alias("potential_revenue"),
        money(potential - value).alias("potential_profit"), "store_id", "product_id",
    )


def build_dead_stock(current: DataFrame, lines: DataFrame, calendar: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Positive current stock with no sale in the store in the ``days`` days up to ``as_of``."""
    d = sales_with_days(lines, calendar).where(F.col("day") <= F.lit(as_of))
    last = d.groupBy("store_id", "product_id").agg(F.max("day").alias("last_sale_day"))
    j = current.join(last, ["store_id", "product_id"], "left")
    dead = F.col("last_sale_day").isNull() | (F.col("last_sale_day") < F.date_sub(F.lit(as_of), days - 1))
    return j.where(dead).select("stock_id", "store_id", "product_id", "quantity", "stock_value", "last_sale_day")


# ----------------------------------------------------------------------------
# Silver-level views
# ----------------------------------------------------------------------------

def build_revenue_by_store(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def build_low_stock(stock_fact: DataFrame, min_quantity: int = 5) -> DataFrame:
    return stock_fact.where(F.col("closing_qty") < min_quantity).select(
        "stock_id", "store_id", "product_id", "date_key", "closing_qty"
    )


def build_delivery_delay_by_store(checkouts: DataFrame) -> DataFrame:
    s = current_sales(checkouts).where(normalize_status("status") == "completed")
    s = s.select(
        "store_id", parse_iso_date("predicted_delivery").alias("_p"), parse_iso_date("delivered_at").alias("_d")
    ).where(F.col("_p").isNotNull() & F.col("_d").isNotNull())
    s = s.withColumn("delay_days", F.datediff("_d", "_p"))
    g = s.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("delay_days") <= 0, 1)).alias("on_time"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )
    return g.select(
        "store_id", "delivered", "on_time", (F.col("on_time") * 100.0 / F.col("delivered")).alias("on_time_percent"),
        "avg_delay_days", "max_delay_days",
    )


def build_price_deviation(checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    items = explode_items(current_sales(checkouts), keep=["id"], fields=["product_id", "unit_price"])
    cat = latest_catalog(catalog).select(F.col("id").alias("_cid"), money("sale_price", 10).alias("_list"))
    j = items.join(cat, items["product_id"] == cat["_cid"]).where(
        F.col("unit_price").isNotNull() & (F.col("_list") > 0)
    )
    paid = money("unit_price")
    j = j.withColumn("_paid", paid).withColumn(
        "_disc", (F.col("_list") - F.col("_paid")).cast("double") * 100.0 / F.col("_list").cast("double")
    )
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.avg("_disc").alias("avg_discount_percent"),
        F.max("_disc").alias("max_discount_percent"),
        F.count(F.when(F.col("_paid") > F.col("_list"), 1)).alias("above_catalogue"),
    )


# ----------------------------------------------------------------------------
# Runners
# ----------------------------------------------------------------------------

class WarehouseView:
    """The warehouse tables over one folder of landing tables, built lazily once per runner."""

    # The calendar is the one these landing tables define, so loads need not
    # build it (see ``with_calendar_flag``) and day columns of warehouse lines
    # are derived from their date keys.
    calendar = None
    days = None

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = RawTables(spark, base_dir)

    def sales(self) -> DataFrame:
        return warehouse_sales(self.raw, calendar=self.calendar)

    def stock(self) -> DataFrame:
        return warehouse_stock(self.raw, calendar=self.calendar)

    def stores(self) -> DataFrame:
        return replay_dim_store(self.raw.shops)

    def products(self) -> DataFrame:
        return replay_dim_product(self.raw.product_catalog, self.raw.product_groups)

    def customers(self) -> DataFrame:
        return replay_dim_customer(self.raw.shoppers)


def weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return _newest_first(build_weekly_sales(w.sales(), w.days))


def sales_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return _newest_first(build_sales_growth(build_weekly_sales(w.sales(), w.days)))


def last_n_weeks(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_last_n_weeks(build_weekly_sales(w.sales(), w.days), n)


def sales_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_sales_year_over_year(w.sales(), w.days)


def store_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_store_performance(w.sales(), w.stores())


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_top_categories(w.sales(), w.products())


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_top_products(w.sales(), w.products())


def top_products_recent(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_top_products_recent(w.sales(), w.days, w.products(), as_of, k)


def monthly_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_monthly_store_sales(w.sales(), w.days)


def sales_cube_store_category(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_sales_cube(w.sales(), w.products())


def customer_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_customer_type_mix(w.sales(), w.customers())


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_customer_revenue(w.sales(), w.days)


def basket_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_basket_metrics(WarehouseView(spark, base_dir).sales())


def weekday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_weekday_sales(w.sales(), w.days)


def product_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_product_abc_classes(WarehouseView(spark, base_dir).sales())


def moving_average_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_moving_average_daily_revenue(w.sales(), w.days)


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_customer_cohort_retention(w.sales(), w.days)


def current_stock_value(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_current_stock_value(w.stock(), w.stores(), w.products()).drop("store_id", "product_id")


def dead_stock(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    current = build_current_stock_value(w.stock(), w.stores(), w.products())
    return build_dead_stock(current, w.sales(), w.days, as_of, days)


def revenue_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return build_revenue_by_store(build_fact_sales(raw.checkouts, raw.product_catalog))


def low_stock(spark: SparkSession, base_dir: str, min_quantity: int = 5) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return build_low_stock(build_fact_stock(raw.stock_readings, raw.product_catalog), min_quantity)


def delivery_delay_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_delivery_delay_by_store(RawTables(spark, base_dir).checkouts)


def price_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return build_price_deviation(raw.checkouts, raw.product_catalog)
