"""Declared schemas of the raw landing tables.

Every consumed table is read with its schema declared, so a drifting file
fails loudly instead of being re-inferred, and Parquet scans read only the
columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOPS = _schema(
    ("id", LongType()), ("name", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("phone", StringType()),
    ("manager_name", StringType()), ("_ingested_at", TimestampNTZType()), ("_row_pos", LongType()),
)

PRODUCT_GROUPS = _schema(("id", LongType()), ("name", StringType()), ("description", StringType()))

PROVIDERS = _schema(("id", LongType()), ("name", StringType()), ("cnpj", StringType()))

PRODUCT_CATALOG = _schema(
    ("id", LongType()), ("name", StringType()), ("description", StringType()),
    ("category_id", LongType()), ("sale_price", DoubleType()), ("cost_price", DoubleType()),
    ("active", BooleanType()), ("_ingested_at", TimestampNTZType()), ("_row_pos", LongType()),
)

SHOPPERS = _schema(
    ("id", LongType()), ("name", StringType()), ("cpf_cnpj", StringType()), ("email", StringType()),
    ("phone", StringType()), ("address", StringType()), ("_ingested_at", TimestampNTZType()),
    ("_row_pos", LongType()),
)

SALE_ITEM = _schema(
    ("product_id", LongType()), ("quantity", IntegerType()), ("unit_price", DoubleType()),
    ("total_price", DoubleType()), ("removed_at", TimestampNTZType()),
)

CHECKOUTS = _schema(
    ("id", LongType()), ("sale_date", StringType()), ("predicted_delivery", StringType()),
    ("delivered_at", StringType()), ("store_id", LongType()), ("client_id", LongType()),
    ("status", StringType()), ("items", ArrayType(SALE_ITEM, True)),
    ("_ingested_at", TimestampNTZType()),
)

STOCK_READINGS = _schema(
    ("id", LongType()), ("store_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("updated_at", StringType()), ("_ingested_at", TimestampNTZType()),
    ("_row_pos", LongType()),
)

TRANSFER_ITEM = _schema(("product_id", LongType()), ("quantity", IntegerType()))

RELOCATIONS = _schema(
    ("id", LongType()), ("from_store_id", LongType()), ("to_store_id", LongType()),
    ("distribution_date", StringType()), ("status", StringType()),
    ("items", ArrayType(TRANSFER_ITEM, True)), ("_ingested_at", TimestampNTZType()),
)

GOODS_RECEIPTS = _schema(
    ("id", LongType()), ("provider_id", LongType()), ("store_id", LongType()),
    ("product_id", LongType()), ("quantity", IntegerType()), ("unit_cost", DoubleType()),
    ("invoice_number", StringType()), ("entry_date", StringType()),
    ("_ingested_at", TimestampNTZType()),
)

API_PAYLOADS = _schema(
    ("payload_id", LongType()), ("entity", StringType()), ("run_at", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()), ("attempt", IntegerType()), ("http_status", IntegerType()),
    ("error", StringType()), ("body", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "shops": SHOPS,
    "product_groups": PRODUCT_GROUPS,
    "providers": PROVIDERS,
    "product_catalog": PRODUCT_CATALOG,
    "shoppers": SHOPPERS,
    "checkouts": CHECKOUTS,
    "stock_readings": STOCK_READINGS,
    "relocations": RELOCATIONS,
    "goods_receipts": GOODS_RECEIPTS,
    "api_payloads": API_PAYLOADS,
}
