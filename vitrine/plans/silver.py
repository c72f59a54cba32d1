"""Silver layer: four dimensions and three facts built from the landing tables.

Each builder is a pure function from DataFrames to a DataFrame; the runners at
the bottom read the landing tables under a folder and return the table.
Lookups against the product catalogue are left joins on a table that does not
grow with sales, so Spark broadcasts it while its estimated size is under the
broadcast threshold and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.money import money
from vitrine.functions.text import classify_tax_id
from vitrine.functions.timestamps import calendar_columns, date_key, parse_iso_date, parse_iso_timestamp
from vitrine.operators.items import explode_items
from vitrine.operators.versions import content_hash, current_version, keep_last, latest_catalog
from vitrine.sources.raw import RawTables

FALLBACK_CALENDAR_START = dt.date(2023, 1, 1)

SALE_ITEM_FIELDS = ["product_id", "quantity", "unit_price", "total_price", "removed_at"]
TRANSFER_ITEM_FIELDS = ["product_id", "quantity"]

FACT_SALES_COLUMNS = [
    "sale_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
    "unit_price", "revenue", "unit_cost", "cost", "profit", "margin",
]
FACT_STOCK_COLUMNS = [
    "stock_id", "store_id", "product_id", "date_key", "opening_qty", "closing_qty",
    "inflow", "outflow", "opening_value", "closing_value",
]
FACT_TRANSFERS_COLUMNS = [
    "transfer_id", "line_no", "from_store_id", "to_store_id", "date_key", "product_id", "quantity", "status",
]


# ----------------------------------------------------------------------------
# Dimensions
# ----------------------------------------------------------------------------

def build_dim_customer(shoppers: DataFrame) -> DataFrame:
    """Customers: last landed row per (id, tax id), typed by tax-id length.

    An id whose tax id changed keeps one row per tax id; null tax ids group
    together. Text is kept exactly as sent.
    """
    last = keep_last(shoppers, ["id", "cpf_cnpj"])
    return last.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("cpf_cnpj").alias("tax_id"),
        "email",
        "phone",
        "address",
        classify_tax_id("cpf_cnpj").alias("customer_type"),
    )


def build_dim_store(shops: DataFrame) -> DataFrame:
    """Stores: last landed row per id; city, state, phone and manager dropped."""
    return keep_last(shops, ["id"]).select(
        F.col("id").alias("store_id"),
        F.col("name").alias("store_name"),
        F.col("address").alias("store_address"),
    )


def catalog_with_categories(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Catalogue rows left-joined to their category rows (a repeated category id repeats products)."""
    g = groups.select(
        F.col("id").alias("_group_id"),
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )
    return catalog.join(g, catalog["category_id"] == g["_group_id"], "left").drop("_group_id")


def build_dim_product(catalog: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Products with category name and description; every catalogue row is kept.

    Without a category table the category text is null.
    """
    if groups is None:
        joined = catalog.withColumns(
            {"category_name": F.lit(None).cast("string"), "category_description": F.lit(None).cast("string")}
        )
    else:
        joined = catalog_with_categories(catalog, groups)
    return joined.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("description").alias("product_description"),
        "category_id",
        "category_name",
        "category_description",
        money("sale_price", 10).alias("sale_price"),
        money("cost_price", 10).alias("cost_price"),
        "active",
    )


def business_date_range(
    checkouts: DataFrame, stock: DataFrame, relocations: DataFrame, receipts: DataFrame
) -> DataFrame:
    """One row (lo, hi): least and greatest business date over the dated columns.

    Each table is reduced to a one-row min/max before the union, so only a few
    rows ever leave the scans.
    """
    sources = [
        (checkouts, ["sale_date", "predicted_delivery", "delivered_at"]),
        (stock, ["updated_at"]),
        (relocations, ["distribution_date"]),
        (receipts, ["entry_date"]),
    ]
    parts = []
    for df, cols in sources:
        dates = [parse_iso_date(c) for c in cols]
        lo = F.least(*dates) if len(dates) > 1 else dates[0]
        hi = F.greatest(*dates) if len(dates) > 1 else dates[0]
        parts.append(df.agg(F.min(lo).alias("lo"), F.max(hi).alias("hi")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def build_dim_date(
    checkouts: DataFrame,
    stock: DataFrame,
    relocations: DataFrame,
    receipts: DataFrame,
    run_date: dt.date | None = None,
    weekend_days=(5, 6, 7),
) -> DataFrame:
    """Every day between the earliest and latest business date, both included.

    With no parseable date at all the range is 2023-01-01 to ``run_date``
    (today when not given).
    """
    end = F.lit(run_date) if run_date is not None else F.current_date()
    rng = business_date_range(checkouts, stock, relocations, receipts)
    lo = F.coalesce(F.col("lo"), F.lit(FALLBACK_CALENDAR_START))
    hi = F.coalesce(F.col("hi"), end)
    days = rng.select(F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("d"))
    return days.select(*calendar_columns("d", weekend_days))


EXTENDED_CALENDAR_START = dt.date(2020, 1, 1)
EXTENDED_CALENDAR_DAYS = 3653  # ten years: 2020-01-01 to 2029-12-31


def build_extended_calendar(
    spark: SparkSession, start: dt.date = EXTENDED_CALENDAR_START, days: int = EXTENDED_CALENDAR_DAYS
) -> DataFrame:
    """A fixed calendar of ``days`` days from ``start`` with names and period starts.

    Adds English day and month names, a Saturday-and-Sunday weekend, and the
    Monday, month, quarter and year each day falls in. Generated by
    ``spark.range``, so it spreads over tasks like any other table.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("d"))
    return base.select(
        *calendar_columns("d", weekend_days=(6, 7)),
        F.date_format("d", "EEEE").alias("day_name"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.date_sub("d", F.weekday("d")).alias("week_start"),
        F.trunc("d", "month").alias("month_start"),
        F.trunc("d", "quarter").alias("quarter_start"),
        F.trunc("d", "year").alias("year_start"),
    )


# ----------------------------------------------------------------------------
# Facts
# ----------------------------------------------------------------------------

def _catalog_values(catalog: DataFrame) -> DataFrame:
    return latest_catalog(catalog).select(
        F.col("id").alias("_cat_id"),
        money("sale_price", 10).alias("_cat_price"),
        money("cost_price", 10).alias("_cat_cost"),
    )


def current_sales(checkouts: DataFrame) -> DataFrame:
    """Each sale's current version: its row landed last (exact repeats collapse)."""
    return current_version(checkouts, "id", ("_ingested_at",))


def sale_lines(
    sales: DataFrame,
    catalog: DataFrame | None,
    cost_basis: str = "item_total",
    margin_unit: str = "fraction",
) -> DataFrame:
    """One row per item of the given sales rows, with catalogue fallbacks and line measures.

    ``cost_basis="item_total"`` takes the item's ``total_price`` as its unit
    cost (the operational system's rule); ``"product_cost"`` takes the
    catalogue cost. Money is computed on 2-place decimals; values that do not
    fit 20 digits become null. ``margin_unit="percent"`` gives the margin as
    a percentage instead of a fraction. Without a catalogue there is no price
    or cost fallback. Extra columns (``_ingested_at``, ``status``,
    ``removed_at``, ``sale_time``, ``_known_product``) serve the loads.
    """
    # Parsed once per sale, below the explode, rather than once per item.
    timed = sales.withColumn("_sale_time", parse_iso_timestamp("sale_date"))
    items = explode_items(
        timed,
        keep=["id", "_sale_time", "store_id", "client_id", "status", "_ingested_at"],
        fields=SALE_ITEM_FIELDS,
    )
    if catalog is None:
        j = items.withColumns(
            {"_cat_id": F.lit(None).cast("long"), "_cat_price": F.lit(None).cast("decimal(10,2)"),
             "_cat_cost": F.lit(None).cast("decimal(10,2)")}
        )
    else:
        cat = _catalog_values(catalog)
        j = items.join(cat, items["product_id"] == cat["_cat_id"], "left")
    unit_price = F.coalesce(money("unit_price"), F.col("_cat_price"))
    if cost_basis == "item_total":
        unit_cost = F.coalesce(money("total_price"), F.col("_cat_cost"))
    elif cost_basis == "product_cost":
        unit_cost = F.col("_cat_cost")
    else:
        raise ValueError(f"unknown cost_basis {cost_basis!r}")
    sale_time = F.col("_sale_time")
    step = j.select(
        F.col("id").alias("sale_id"),
        "line_no",
        date_key(F.to_date(sale_time)).alias("date_key"),
        "store_id",
        F.col("client_id").alias("customer_id"),
        "product_id",
        "quantity",
        unit_price.alias("unit_price"),
        unit_cost.alias("unit_cost"),
        "_ingested_at",
        "status",
        "removed_at",
        F.col("total_price").alias("_item_total"),
        sale_time.alias("sale_time"),
        F.col("_cat_id").isNotNull().alias("_known_product"),
        F.col("_cat_cost"),
    )
    revenue = money(F.col("quantity") * F.col("unit_price"))
    cost = money(F.col("quantity") * F.col("unit_cost"))
    step = step.withColumns({"revenue": revenue, "cost": cost})
    step = step.withColumn("profit", money(F.col("revenue") - F.col("cost")))
    if margin_unit not in ("fraction", "percent"):
        raise ValueError(f"unknown margin_unit {margin_unit!r}")
    scale = 100.0 if margin_unit == "percent" else 1.0
    margin = F.when(
        F.col("revenue") > 0, F.col("profit").cast("double") * scale / F.col("revenue").cast("double")
    )
    return step.withColumn("margin", margin)


def select_fact_sales(lines: DataFrame) -> DataFrame:
    """The silver sales fact's columns and types."""
    return lines.select(
        "sale_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        "revenue",
        F.col("unit_cost").try_cast("decimal(10,2)").alias("unit_cost"),
        "cost", "profit", "margin",
    )


def build_fact_sales(checkouts: DataFrame, catalog: DataFrame, cost_basis: str = "item_total") -> DataFrame:
    """One row per item of each sale's current version; nothing is filtered."""
    return select_fact_sales(sale_lines(current_sales(checkouts), catalog, cost_basis))


def current_readings(stock: DataFrame) -> DataFrame:
    """Each reading's current version: greatest ``_ingested_at``, then ``_row_pos``."""
    return current_version(stock, "id", ("_ingested_at", "_row_pos"))


def stock_series(readings: DataFrame, catalog: DataFrame | None, order_by=("_row_pos", "id")) -> DataFrame:
    """Opening/closing quantities along each (store, product) series of readings.

    The series follows landing order by default; pass
    ``order_by=("updated_at", "id")`` to follow reading time instead. The
    first reading opens at 0 with no inflow or outflow. Both quantities are
    valued at the product's current catalogue cost; without a catalogue the
    cost is 0.
    """
    w = Window.partitionBy("store_id", "product_id").orderBy(*order_by)
    return stock_movements(readings.withColumn("_prev", F.lag("quantity").over(w)), catalog)


def stock_movements(readings: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Quantities and values of readings that know the quantity before them (``_prev``)."""
    change = F.col("quantity").cast("long") - F.col("_prev").cast("long")
    s = readings.withColumns(
        {
            "opening_qty": F.coalesce(F.col("_prev"), F.lit(0)).cast("int"),
            "closing_qty": F.col("quantity"),
            "inflow": F.greatest(change, F.lit(0)).try_cast("int"),
            "outflow": F.greatest(-change, F.lit(0)).try_cast("int"),
            "date_key": date_key(parse_iso_date("updated_at")),
        }
    )
    if catalog is None:
        s = s.withColumns({"_cat_id": F.lit(None).cast("long"), "_cat_cost": F.lit(0).cast("decimal(10,2)")})
    else:
        cat = _catalog_values(catalog).select("_cat_id", "_cat_cost")
        s = s.join(cat, s["product_id"] == cat["_cat_id"], "left")
    return s.withColumns(
        {
            "opening_value": money(F.col("opening_qty") * F.col("_cat_cost")),
            "closing_value": money(F.col("closing_qty") * F.col("_cat_cost")),
            "stock_id": F.col("id"),
        }
    )


def nightly_versions(stock: DataFrame) -> DataFrame:
    """Each reading's last row of every night, with the quantity before it (``_prev``).

    A version is placed in the series of its own store and product, among the
    current versions of all other readings: the one before it there gives
    ``_prev``. ``_batch`` is the night, the UTC date the row landed.
    """
    newest = Window.partitionBy("id").orderBy(F.col("_ingested_at").desc(), F.col("_row_pos").desc(), content_hash(stock).desc())
    rows = stock.withColumn("_batch", F.to_date("_ingested_at")).withColumns(
        {"_rank": F.row_number().over(newest), "_later": F.lag("_batch").over(newest)}
    )
    rows = rows.where(F.col("_later").isNull() | (F.col("_later") != F.col("_batch")))
    series = Window.partitionBy("store_id", "product_id").orderBy("_row_pos", "id")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    current = F.col("_rank") == 1
    quantity = F.struct(F.col("id"), F.col("quantity"))
    rows = rows.withColumn("_one_back", F.last(F.when(current, quantity), ignorenulls=True).over(earlier))
    # A version's own current row may come before it; then the current row before that one counts.
    both = F.struct(F.col("id"), F.col("quantity"), F.col("_one_back.quantity").alias("before"))
    rows = rows.withColumn("_last", F.last(F.when(current, both), ignorenulls=True).over(earlier))
    prev = F.when(F.col("_last.id") == F.col("id"), F.col("_last.before")).otherwise(F.col("_last.quantity"))
    return rows.withColumn("_prev", prev).drop("_rank", "_later", "_one_back", "_last")


def build_fact_stock(stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per reading (current version) with its stock movement and value."""
    return stock_series(current_readings(stock), catalog).select(*FACT_STOCK_COLUMNS)


def transfer_lines(relocations: DataFrame) -> DataFrame:
    """One row per transferred item, header columns carried through the explode."""
    dated = relocations.withColumn("_date_key", date_key(parse_iso_date("distribution_date")))
    items = explode_items(
        dated,
        keep=["id", "from_store_id", "to_store_id", "_date_key", "status", "_ingested_at"],
        fields=TRANSFER_ITEM_FIELDS,
    )
    return items.select(
        F.col("id").alias("transfer_id"),
        "line_no",
        "from_store_id",
        "to_store_id",
        F.col("_date_key").alias("date_key"),
        "product_id",
        "quantity",
        "status",
        "_ingested_at",
    )


def build_fact_transfers(relocations: DataFrame) -> DataFrame:
    """One row per item of each transfer; same-store and cancelled transfers stay."""
    return transfer_lines(relocations).select(*FACT_TRANSFERS_COLUMNS)


# ----------------------------------------------------------------------------
# Runners over a folder of landing tables
# ----------------------------------------------------------------------------

def calendar_from(raw: RawTables, run_date: dt.date | None = None) -> DataFrame:
    return build_dim_date(raw.checkouts, raw.stock_readings, raw.relocations, raw.goods_receipts, run_date)


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dim_customer(RawTables(spark, base_dir).shoppers)


def dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dim_store(RawTables(spark, base_dir).shops)


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return build_dim_product(raw.product_catalog, raw.product_groups)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_from(RawTables(spark, base_dir))


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return build_fact_sales(raw.checkouts, raw.product_catalog)


def fact_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return build_fact_stock(raw.stock_readings, raw.product_catalog)


def fact_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_fact_transfers(RawTables(spark, base_dir).relocations)


