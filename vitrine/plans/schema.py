"""Warehouse table definitions: typed columns, keys, required columns, defaults and views.

Plain Parquet tables carry types but not keys, NOT NULL or defaults, so each
table's definition is kept here and enforced by the load checks
(``vitrine.plans.warehouse``). ``setup_warehouse`` creates any missing table
empty with its declared types and registers the analytic views as temporary
views over the stored tables, so ``spark.sql`` sees tables and views alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import analytics
from vitrine.session import scratch_dir, use_utc


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: str  # Spark DDL
    key: tuple[str, ...]
    business_key: tuple[str, ...]
    required: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    kind: str = "dimension"


WAREHOUSE_TABLES = [
    TableSpec(
        "dim_customer",
        "customer_sk bigint, customer_id bigint, customer_name string, tax_id string, email string, phone string, "
        "address string, customer_type string, loaded_at timestamp_ntz",
        ("customer_sk",), ("customer_id",), ("customer_id", "customer_name", "tax_id"),
    ),
    TableSpec(
        "dim_store", "store_sk bigint, store_id bigint, store_name string, store_address string, loaded_at timestamp_ntz",
        ("store_sk",), ("store_id",), ("store_id", "store_name"),
    ),
    TableSpec(
        "dim_product",
        "product_sk bigint, product_id bigint, product_name string, product_description string, category_id bigint, "
        "category_name string, category_description string, sale_price decimal(10,2), cost_price decimal(10,2), "
        "active boolean, loaded_at timestamp_ntz",
        ("product_sk",), ("product_id",), ("product_id", "product_name"), {"active": True},
    ),
    TableSpec(
        "dim_date",
        "date_key int, full_date date, year int, quarter int, month int, week int, day int, weekday int, "
        "is_weekend boolean, load_round int",
        ("date_key",), ("full_date",),
        ("date_key", "full_date", "year", "quarter", "month", "week", "day", "weekday", "is_weekend"),
    ),
    TableSpec(
        "fact_sales",
        "sale_sk bigint, sale_id bigint, line_no int, date_key int, store_id bigint, customer_id bigint, "
        "product_id bigint, quantity int, unit_price decimal(10,2), revenue decimal(10,2), unit_cost decimal(10,2), "
        "cost decimal(10,2), profit decimal(10,2), margin decimal(5,2), loaded_at timestamp_ntz",
        ("sale_sk",), ("sale_id", "line_no"),
        ("sale_id", "date_key", "store_id", "customer_id", "product_id", "quantity", "unit_price", "revenue",
         "unit_cost", "cost", "profit"),
        kind="fact",
    ),
    TableSpec(
        "fact_stock",
        "stock_sk bigint, stock_id bigint, store_id bigint, product_id bigint, date_key int, opening_qty int, "
        "closing_qty int, inflow int, outflow int, opening_value decimal(10,2), closing_value decimal(10,2), "
        "loaded_at timestamp_ntz",
        ("stock_sk",), ("stock_id",), ("stock_id", "date_key", "product_id", "store_id", "closing_qty", "closing_value"),
        {"opening_qty": 0, "inflow": 0, "outflow": 0, "opening_value": 0}, kind="fact",
    ),
    TableSpec(
        "fact_transfers",
        "transfer_sk bigint, transfer_id bigint, line_no int, date_key int, from_store_id bigint, to_store_id bigint, "
        "product_id bigint, quantity int, status string, loaded_at timestamp_ntz",
        ("transfer_sk",), ("transfer_id", "line_no"),
        ("transfer_id", "date_key", "product_id", "from_store_id", "to_store_id", "quantity"), kind="fact",
    ),
]

TEXT_LIMITS = {
    "dim_customer": {"customer_name": 255, "tax_id": 14, "email": 255, "phone": 20, "customer_type": 20},
    "dim_store": {"store_name": 255},
    "dim_product": {"product_name": 255, "category_name": 255},
    "fact_transfers": {"status": 50},
}


def declared_columns(t: TableSpec) -> list[tuple[str, str]]:
    """(name, type) pairs of a table's DDL; commas inside a type's parentheses do not split."""
    parts = re.split(r",\s*(?![^()]*\))", t.columns)
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def spec(name: str) -> TableSpec:
    return next(t for t in WAREHOUSE_TABLES if t.name == name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply a table's defaults and list each row's violations of its definition.

    Missing columns get their default (never an explicit null); every declared
    column is cast to its type with ``try_cast``, so a value that does not fit
    (numeric overflow) becomes null and is reported; required columns must be
    non-null and text must fit its length. Adds ``violations``, an array of
    codes such as ``null:tax_id``, ``overflow:revenue`` or ``too_long:status``.
    """
    t = spec(table)
    declared = declared_columns(t)
    out = df
    for col, _ in declared:
        if col not in out.columns:
            out = out.withColumn(col, F.lit(t.defaults.get(col)))
    checks = []
    cast_cols = []
    for col, typ in declared:
        cast = F.col(col).try_cast(typ)
        cast_cols.append(cast.alias(col))
        checks.append(F.when(F.col(col).isNotNull() & cast.isNull(), F.lit(f"overflow:{col}")))
        if col in t.required:
            checks.append(F.when(F.col(col).isNull(), F.lit(f"null:{col}")))
        limit = TEXT_LIMITS.get(table, {}).get(col)
        if limit:
            checks.append(F.when(F.length(col) > limit, F.lit(f"too_long:{col}")))
    violations = F.array_compact(F.array(*checks))
    return out.select(*cast_cols, violations.alias("violations"))


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Business-key values held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def broken_rules(table: DataFrame, name: str) -> str | None:
    """What keeps a written warehouse table from being published, or None.

    Its columns must have their declared types and its business key must be
    filled and unique. A fact must also keep its required columns, number
    ranges and text lengths; the source allows gaps in dimensions.
    """
    t = spec(name)
    types = {f.name: f.dataType.simpleString() for f in table.schema}
    wrong = [c for c, kind in declared_columns(t) if c != "load_round" and types.get(c) != kind]
    if wrong:
        return f"{name}: missing or of another type: {', '.join(wrong)}"
    gap = F.greatest(*[F.col(c).isNull() for c in t.business_key], F.lit(False))
    keys = duplicate_keys(table, t.business_key).agg(F.count(F.lit(1)).alias("n")).first().n
    empty = table.where(gap).count()
    if keys or empty:
        return f"{name}: {keys} repeated and {empty} incomplete values of ({', '.join(t.business_key)})"
    if t.kind == "fact":
        bad = conform(table, name).select(F.explode("violations").alias("rule")).groupBy("rule").count().orderBy("rule").collect()
        if bad:
            return f"{name}: " + ", ".join(f"{r['rule']} in {r['count']} rows" for r in bad)
    return None


VIEWS = ["weekly_sales", "sales_growth", "store_performance", "top_categories", "top_products", "current_stock_value"]


def create_tables(spark: SparkSession, root: str) -> None:
    """Create every missing warehouse table, empty, with its declared types."""
    for spec in WAREHOUSE_TABLES:
        path = f"{root}/{spec.name}"
        try:
            spark.read.parquet(path)
        except Exception:
            spark.createDataFrame([], spec.columns).write.mode("overwrite").parquet(path)


def register_views(spark: SparkSession, root: str) -> None:
    """Register the stored tables and the six analytic views as temporary views."""
    t = {spec.name: spark.read.parquet(f"{root}/{spec.name}") for spec in WAREHOUSE_TABLES}
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    weekly = analytics.build_weekly_sales(t["fact_sales"], t["dim_date"])
    weekly.createOrReplaceTempView("weekly_sales")
    analytics.build_sales_growth(weekly).createOrReplaceTempView("sales_growth")
    analytics.build_store_performance(t["fact_sales"], t["dim_store"]).createOrReplaceTempView("store_performance")
    analytics.build_top_categories(t["fact_sales"], t["dim_product"]).createOrReplaceTempView("top_categories")
    analytics.build_top_products(t["fact_sales"], t["dim_product"]).createOrReplaceTempView("top_products")
    analytics.build_current_stock_value(t["fact_stock"], t["dim_store"], t["dim_product"]).drop(
        "store_id", "product_id"
    ).createOrReplaceTempView("current_stock_value")


def setup_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create tables and views; one row per object with its columns and keys."""
    use_utc(spark)
    create_tables(spark, root)
    register_views(spark, root)
    rows = []
    for spec in WAREHOUSE_TABLES:
        cols = [name for name, _ in declared_columns(spec)]
        rows.append((spec.name, spec.kind, cols, list(spec.key), list(spec.business_key), list(spec.required)))
    for view in VIEWS:
        rows.append((view, "view", spark.table(view).columns, [], [], []))
    schema = (
        "object_name string, kind string, columns array<string>, primary_key array<string>, "
        "business_key array<string>, required array<string>"
    )
    return spark.createDataFrame(rows, schema).withColumn("column_count", F.size("columns"))


def warehouse_schema_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create an empty warehouse in a new folder and list its tables and views."""
    return setup_warehouse(spark, scratch_dir(spark, "warehouse-setup"))
