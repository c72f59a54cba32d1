"""Warehouse loads: checked, newer-wins upserts of the silver tables.

The nightly flow lands one batch per UTC day of ``_ingested_at`` and applies
it to each warehouse table in day order. ``replay_*`` compute the state after
every batch has been applied, in one plan over the whole history: each key
ends as its accepted version with the greatest load time, and surrogate keys
are numbered by (day of first acceptance, business key) exactly as inserting
each day's new keys after the current maximum would number them. The
incremental ``vitrine.operators.upsert.upsert`` applies a single new batch to
a stored table.

Checks replace database constraints: every rejected line is kept with its
reasons in a quarantine table instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import rounded_ratio, to_cents
from vitrine.functions.text import classify_tax_id

from vitrine.operators.upsert import replay_upserts
from vitrine.plans.silver import (
    catalog_with_categories,
    nightly_versions,
    sale_lines,
    stock_movements,
    transfer_lines,
)
from vitrine.functions.money import money
from vitrine.sources.raw import RawTables

MONEY_LIMIT = 10**8  # NUMERIC(10,2) holds magnitudes below this
MARGIN_LIMIT = 1000  # NUMERIC(5,2) holds magnitudes below this
STATUS_MAX_LENGTH = 50  # VARCHAR(50)

SALES_MONEY = ["unit_price", "revenue", "unit_cost", "cost", "profit"]

FACT_SALES_WAREHOUSE_COLUMNS = [
    "sale_sk", "sale_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
    "unit_price", "revenue", "unit_cost", "cost", "profit", "margin", "loaded_at",
]


def batch_day(c: str = "_ingested_at") -> Column:
    """The nightly batch a landed row belongs to: the UTC date it landed."""
    return F.to_date(F.col(c))


def id_flags(ids: DataFrame, id_col: str, alias: str, flag: str) -> DataFrame:
    """Distinct ids of a dimension with a true flag, for presence checks by left join."""
    return ids.select(F.col(id_col).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_calendar_flag(df: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Add ``_date_ok``: whether the row's ``date_key`` is a day of ``calendar``.

    ``calendar=None`` means the calendar spans the landing tables the rows come
    from. It runs from the least to the greatest parseable date over those
    tables, and a row's own date is one of them, so every parsed date is in
    it: the check needs no calendar, and the four date scans are saved.
    """
    if calendar is None:
        return df.withColumn("_date_ok", F.when(F.col("date_key").isNotNull(), F.lit(True)))
    days = calendar.select(F.col("date_key").alias("_dk"), F.lit(True).alias("_date_ok"))
    return df.join(days, df["date_key"] == days["_dk"], "left").drop("_dk")


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted distinct codes of the failing checks (an empty array when all pass)."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(codes)))


# ----------------------------------------------------------------------------
# Sales
# ----------------------------------------------------------------------------

def checked_sale_lines(
    checkouts: DataFrame,
    catalog: DataFrame,
    shops: DataFrame,
    shoppers: DataFrame,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Lines of every landed sale version with ``loaded_at`` and their rejection ``reasons``.

    A line is accepted when its date, store, customer and product are known,
    its quantity and money are present, money magnitudes are below 10^8 and
    its margin (rounded to 2 places) is below 1000 in magnitude.
    """
    lines = sale_lines(checkouts, catalog).withColumns({"loaded_at": F.col("_ingested_at"), "_batch": batch_day()})
    lines = (
        with_calendar_flag(lines, calendar)
        .join(id_flags(shops, "id", "_sk", "_store_ok"), F.col("store_id") == F.col("_sk"), "left")
        .join(id_flags(shoppers, "id", "_ck", "_customer_ok"), F.col("customer_id") == F.col("_ck"), "left")
    )
    margin = F.when(F.col("revenue") > 0, rounded_ratio(to_cents("profit"), to_cents("revenue"), 100))
    lines = lines.withColumn("_margin2", margin)
    null_measure = F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("unit_cost").isNull()
    overflow = F.lit(False)
    for c in SALES_MONEY:
        # An amount is null although all it is made of is there when it is too large for its type.
        overflow = overflow | (F.abs(F.col(c)) >= MONEY_LIMIT) | (F.col(c).isNull() & ~null_measure)
    checks = [
        ("null_date", F.col("date_key").isNull()),
        ("unknown_date", F.col("date_key").isNotNull() & F.col("_date_ok").isNull()),
        ("null_store", F.col("store_id").isNull()),
        ("unknown_store", F.col("store_id").isNotNull() & F.col("_store_ok").isNull()),
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_customer_ok").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & ~F.col("_known_product")),
        ("null_measure", null_measure),
        ("money_overflow", F.coalesce(overflow, F.lit(False))),
        ("margin_overflow", F.coalesce(F.abs(F.col("_margin2")) >= MARGIN_LIMIT, F.lit(False))),
    ]
    return lines.withColumn("reasons", _reasons(checks))


def warehouse_sales_values(checked: DataFrame) -> DataFrame:
    """Accepted lines in the warehouse fact's types (money NUMERIC(10,2), margin NUMERIC(5,2))."""
    return accepted(checked).select(
        "sale_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
        *[F.col(c).cast("decimal(10,2)").alias(c) for c in SALES_MONEY],
        F.col("_margin2").cast("decimal(5,2)").alias("margin"),
        "loaded_at", "_batch",
    )


def replay_fact_sales(checked: DataFrame, with_keys: bool = True) -> DataFrame:
    """Warehouse sales fact after every nightly batch: one row per (sale_id, line_no).

    Each key holds its accepted version with the greatest ``loaded_at``;
    ``sale_sk`` numbers keys from 1 by (day first accepted, sale_id, line_no).
    """
    return replay(LOADS["fact_sales"], warehouse_sales_values(checked), with_keys)


def quarantined_sales(checked: DataFrame) -> DataFrame:
    """Rejected line versions with their reasons (exact repeats once)."""
    return (
        checked.where(F.size("reasons") > 0)
        .select("sale_id", "line_no", "loaded_at", "reasons")
        .dropDuplicates(["sale_id", "line_no", "loaded_at"])
    )


def quarantined_rows(checked: DataFrame, keys) -> DataFrame:
    """Rejected rows of any checked load input: keys, load time and reasons."""
    return checked.where(F.size("reasons") > 0).select(*keys, "loaded_at", "reasons").dropDuplicates([*keys, "loaded_at"])


def sales_inputs(raw: RawTables, calendar: DataFrame | None = None) -> DataFrame:
    """Checked sales lines; without a calendar, the one these landing tables define."""
    return checked_sale_lines(raw.checkouts, raw.product_catalog, raw.shops, raw.shoppers, calendar)


def warehouse_sales(raw: RawTables, with_keys: bool = False, calendar: DataFrame | None = None) -> DataFrame:
    """The warehouse sales fact as the nightly loads leave it (for the analytic views)."""
    fact = replay_fact_sales(sales_inputs(raw, calendar), with_keys=with_keys)
    return fact


# ----------------------------------------------------------------------------
# Stock
# ----------------------------------------------------------------------------

def checked_stock_rows(
    stock: DataFrame, catalog: DataFrame, shops: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Each reading's version as of each nightly batch, with fact_stock values and ``reasons``.

    A batch carries a reading's latest version landed that day. Its values are
    those it would have if it were the reading's current version.
    """
    rows = stock_movements(nightly_versions(stock), catalog).withColumn("loaded_at", F.col("_ingested_at"))
    rows = with_calendar_flag(rows, calendar).join(
        id_flags(shops, "id", "_sk", "_store_ok"), F.col("store_id") == F.col("_sk"), "left"
    )
    checks = [
        ("null_date", F.col("date_key").isNull()),
        ("unknown_date", F.col("date_key").isNotNull() & F.col("_date_ok").isNull()),
        ("null_store", F.col("store_id").isNull()),
        ("unknown_store", F.col("store_id").isNotNull() & F.col("_store_ok").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("_cat_id").isNull()),
        ("null_measure", F.col("closing_qty").isNull() | F.col("closing_value").isNull()),
        ("money_overflow", F.coalesce(F.abs(F.col("closing_value")) >= MONEY_LIMIT, F.lit(False))),
    ]
    return rows.withColumn("reasons", _reasons(checks))


def replay_fact_stock(checked: DataFrame, with_keys: bool = True) -> DataFrame:
    """Warehouse stock fact after every nightly batch: one row per accepted reading id."""
    return replay(LOADS["fact_stock"], warehouse_stock_values(checked), with_keys)


def warehouse_stock_values(checked: DataFrame) -> DataFrame:
    """Accepted readings in the warehouse fact's types; an opening value too large for its type is null."""
    return accepted(checked).select(
        "stock_id", "store_id", "product_id", "date_key", "opening_qty", "closing_qty", "inflow", "outflow",
        F.col("opening_value").try_cast("decimal(10,2)").alias("opening_value"),
        F.col("closing_value").cast("decimal(10,2)").alias("closing_value"),
        "loaded_at", "_row_pos", "_batch",
    )


def warehouse_stock(raw: RawTables, with_keys: bool = False, calendar: DataFrame | None = None) -> DataFrame:
    return replay_fact_stock(checked_stock_rows(raw.stock_readings, raw.product_catalog, raw.shops, calendar), with_keys)


# ----------------------------------------------------------------------------
# Transfers
# ----------------------------------------------------------------------------

def checked_transfer_rows(
    relocations: DataFrame, catalog: DataFrame, shops: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Transfer items with ``loaded_at`` and their rejection ``reasons``."""
    rows = transfer_lines(relocations).withColumns({"loaded_at": F.col("_ingested_at"), "_batch": batch_day()})
    products = id_flags(catalog, "id", "_pk", "_product_ok")
    rows = (
        with_calendar_flag(rows, calendar)
        .join(products, F.col("product_id") == F.col("_pk"), "left")
        .join(id_flags(shops, "id", "_fk", "_from_ok"), F.col("from_store_id") == F.col("_fk"), "left")
        .join(id_flags(shops, "id", "_tk", "_to_ok"), F.col("to_store_id") == F.col("_tk"), "left")
    )
    checks = [
        ("null_date", F.col("date_key").isNull()),
        ("unknown_date", F.col("date_key").isNotNull() & F.col("_date_ok").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("_product_ok").isNull()),
        ("null_from_store", F.col("from_store_id").isNull()),
        ("unknown_from_store", F.col("from_store_id").isNotNull() & F.col("_from_ok").isNull()),
        ("null_to_store", F.col("to_store_id").isNull()),
        ("unknown_to_store", F.col("to_store_id").isNotNull() & F.col("_to_ok").isNull()),
        ("null_measure", F.col("quantity").isNull()),
        ("status_too_long", F.coalesce(F.length("status") > STATUS_MAX_LENGTH, F.lit(False))),
    ]
    return rows.withColumn("reasons", _reasons(checks))


def replay_fact_transfers(checked: DataFrame, with_keys: bool = True) -> DataFrame:
    return replay(LOADS["fact_transfers"], accepted(checked), with_keys)


# ----------------------------------------------------------------------------
# Dimensions
# ----------------------------------------------------------------------------

def customer_versions(shoppers: DataFrame) -> DataFrame:
    return shoppers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("cpf_cnpj").alias("tax_id"), "email", "phone",
        "address", classify_tax_id("cpf_cnpj").alias("customer_type"), F.col("_ingested_at").alias("loaded_at"), "_row_pos", batch_day().alias("_batch"),
    )


def replay_dim_customer(shoppers: DataFrame) -> DataFrame:
    """Customer dimension after every nightly batch.

    Per batch each id applies its last landed row. An existing id takes the
    new name, email, phone, address, type and load time but keeps its first
    tax id and surrogate key.
    """
    return replay(LOADS["dim_customer"], customer_versions(shoppers))


def store_versions(shops: DataFrame) -> DataFrame:
    return shops.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name"), F.col("address").alias("store_address"),
        F.col("_ingested_at").alias("loaded_at"), "_row_pos", batch_day().alias("_batch"),
    )


def replay_dim_store(shops: DataFrame) -> DataFrame:
    """Store dimension after every nightly batch; surrogate keys never change."""
    return replay(LOADS["dim_store"], store_versions(shops))


def one_category_per_id(groups: DataFrame) -> DataFrame:
    """One category row per id; for a repeated id the least (name, description) is taken."""
    return groups.groupBy("id").agg(F.min(F.struct("name", "description")).alias("_g")).select(
        "id", F.col("_g.name").alias("name"), F.col("_g.description").alias("description")
    )


def product_versions(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    return catalog_with_categories(catalog, one_category_per_id(groups)).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("description").alias("product_description"),
        "category_id", "category_name", "category_description",
        money("sale_price", 10).alias("sale_price"), money("cost_price", 10).alias("cost_price"),
        "active", F.col("_ingested_at").alias("loaded_at"), "_row_pos", batch_day().alias("_batch"),
    )


def replay_dim_product(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Product dimension after every nightly batch; the first load time stays."""
    return replay(LOADS["dim_product"], product_versions(catalog, groups))


# ----------------------------------------------------------------------------
# The rules of each load
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class Load:
    """How a warehouse table takes the versions that land each night.

    ``columns`` are the table's columns in order, the surrogate key first, then
    the ``keys``. ``first`` columns keep their first value; all others follow
    the version that is last by ``last_order``. ``landing`` names the landing
    table; ``versions`` checks rows of it, and ``values`` turns the accepted
    ones into the table's columns.
    """
    landing: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    last_order: tuple[str, ...]
    versions: Callable[[RawTables, DataFrame], DataFrame]
    values: Callable[[DataFrame], DataFrame] = lambda checked: accepted(checked)
    first: tuple[str, ...] = ()

    @property
    def updated(self) -> list[str]:
        return [c for c in self.columns[1:] if c not in self.keys + self.first]


def accepted(checked: DataFrame) -> DataFrame:
    """Checked versions without a reason for rejection; dimensions have no such checks."""
    return checked.where(F.size("reasons") == 0) if "reasons" in checked.columns else checked


def replay(load: Load, versions: DataFrame, with_keys: bool = True) -> DataFrame:
    """A warehouse table after every nightly batch of accepted versions."""
    table = replay_upserts(
        versions, keys=load.keys, batch_col="_batch", last_order=load.last_order, update_cols=load.updated, first_cols=load.first,
        key_name=load.columns[0] if with_keys else None, key_order=load.keys,
    )
    return table.select(*load.columns[0 if with_keys else 1:])


LOADS = {
    "dim_customer": Load(
        "shoppers", ("customer_id",),
        ("customer_sk", "customer_id", "customer_name", "tax_id", "email", "phone", "address", "customer_type", "loaded_at"),
        ("_batch", "_row_pos"), lambda raw, rows: customer_versions(rows), first=("tax_id",),
    ),
    "dim_store": Load(
        "shops", ("store_id",), ("store_sk", "store_id", "store_name", "store_address", "loaded_at"),
        ("_batch", "_row_pos"), lambda raw, rows: store_versions(rows),
    ),
    "dim_product": Load(
        "product_catalog", ("product_id",),
        ("product_sk", "product_id", "product_name", "product_description", "category_id", "category_name",
         "category_description", "sale_price", "cost_price", "active", "loaded_at"),
        ("_batch", "_row_pos"), lambda raw, rows: product_versions(rows, raw.product_groups), first=("loaded_at",),
    ),
    "fact_stock": Load(
        "stock_readings", ("stock_id",),
        ("stock_sk", "stock_id", "store_id", "product_id", "date_key", "opening_qty", "closing_qty", "inflow", "outflow",
         "opening_value", "closing_value", "loaded_at"),
        ("loaded_at", "_row_pos"), lambda raw, rows: checked_stock_rows(rows, raw.product_catalog, raw.shops), warehouse_stock_values,
    ),
    "fact_sales": Load(
        "checkouts", ("sale_id", "line_no"), tuple(FACT_SALES_WAREHOUSE_COLUMNS), ("loaded_at",),
        lambda raw, rows: checked_sale_lines(rows, raw.product_catalog, raw.shops, raw.shoppers), warehouse_sales_values,
    ),
    "fact_transfers": Load(
        "relocations", ("transfer_id", "line_no"),
        ("transfer_sk", "transfer_id", "line_no", "date_key", "from_store_id", "to_store_id", "product_id", "quantity", "status", "loaded_at"),
        ("loaded_at",), lambda raw, rows: checked_transfer_rows(rows, raw.product_catalog, raw.shops),
    ),
}


# ----------------------------------------------------------------------------
# Runners
# ----------------------------------------------------------------------------

def upsert_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_dim_customer(RawTables(spark, base_dir).shoppers)


def upsert_dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_dim_store(RawTables(spark, base_dir).shops)


def upsert_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return replay_dim_product(raw.product_catalog, raw.product_groups)


def upsert_fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return replay_fact_sales(sales_inputs(raw)).select(*FACT_SALES_WAREHOUSE_COLUMNS)


def upsert_fact_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return warehouse_stock(raw, with_keys=True).select(
        "stock_sk", "stock_id", "store_id", "product_id", "date_key", "opening_qty", "closing_qty", "inflow",
        "outflow", "opening_value", "closing_value", "loaded_at",
    )


def upsert_fact_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    checked = checked_transfer_rows(raw.relocations, raw.product_catalog, raw.shops)
    return replay_fact_transfers(checked).select(
        "transfer_sk", "transfer_id", "line_no", "date_key", "from_store_id", "to_store_id", "product_id",
        "quantity", "status", "loaded_at",
    )


def sales_quality_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantined_sales(sales_inputs(RawTables(spark, base_dir)))


