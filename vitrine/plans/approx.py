"""Buyers, ticket sizes and heavy products, within stated error bounds.

* distinct buyers and heavy products are counted exactly, which one pass with
  partial aggregation gives at no more cost than a sketch and a recount;
* ticket quantiles: Greenwald–Khanna (``percentile_approx``) with an accuracy
  whose rank error is far inside one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.analytics import WarehouseView, sales_with_days

QUANTILE_ACCURACY = 10000  # rank error at most n / accuracy
HEAVY_SHARE = 0.01


def build_approx_distinct_buyers(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct buyers per store and month: repeated buyers drop out before and after the shuffle, then rows are counted."""
    months = sales_with_days(lines, calendar).withColumn("month", F.trunc("day", "month"))
    buyers = months.select("store_id", "month", "customer_id").distinct()
    return buyers.groupBy("store_id", "month").agg(F.count("customer_id").cast("double").alias("buyers_estimate"))


def build_approx_ticket_quantiles(lines: DataFrame) -> DataFrame:
    tickets = lines.groupBy("store_id", "sale_id").agg(F.sum("revenue").alias("value"))
    q = tickets.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "store_id", "sales", F.col("_q")[0].cast("decimal(20,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(20,2)").alias("p90"),
    )


def build_approx_heavy_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products whose positive units exceed ``share`` of all positive units.

    Each task adds up its own lines first, so a product in every sale is one
    row per task in the shuffle, and the counts are exact.
    """
    sold = lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
    units = sold.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_estimate"))
    total = units.agg(F.sum("units_estimate").alias("_total"))
    heavy = units.join(F.broadcast(total), F.col("units_estimate") > F.col("_total") * share)
    return heavy.select("product_id", "units_estimate")


def approx_distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WarehouseView(spark, base_dir)
    return build_approx_distinct_buyers(w.sales(), w.days)


def approx_ticket_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_approx_ticket_quantiles(WarehouseView(spark, base_dir).sales())


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_approx_heavy_products(WarehouseView(spark, base_dir).sales())
