"""Products that are sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.warehouse import warehouse_sales
from vitrine.sources.raw import RawTables

CHUNK = 64


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of products of each basket: sale_id, product_a < product_b.

    ``baskets`` has sale_id and products, a sorted list without repeats. The
    pairs of a very large sale are too many for one task: its list is cut into
    chunks of 64, and each two chunks go to a task of their own.
    """
    last = F.floor((F.size("products") - 1) / CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("products", i * CHUNK + 1, CHUNK))
    small = baskets.where(F.size("products") <= CHUNK).select("sale_id", F.col("products").alias("left"), F.col("products").alias("right"))
    large = baskets.where(F.size("products") > CHUNK).select("sale_id", chunks.alias("chunks"))
    large = large.select("sale_id", "chunks", F.posexplode("chunks").alias("i", "left"))
    large = large.select("sale_id", "i", "left", F.posexplode("chunks").alias("j", "right")).where("i <= j")
    parts = small.union(large.repartition("sale_id", "i", "j").select("sale_id", "left", "right"))
    return parts.select("sale_id", F.explode("left").alias("product_a"), "right").select(
        "sale_id", "product_a", F.explode("right").alias("product_b")).where("product_a < product_b")


def build_products_bought_together(lines: DataFrame) -> DataFrame:
    """Per pair of products: sales with both, sales with each, and how much more often than chance they meet.

    ``lines`` has sale_id and product_id; a product counts once a sale.
    """
    baskets = lines.groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    sales = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("sales"))
    pairs = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales_together"))
    pairs = pairs.join(sales.toDF("product_a", "sales_a"), "product_a").join(sales.toDF("product_b", "sales_b"), "product_b")
    total = baskets.agg(F.count(F.lit(1)).alias("all_sales"))  # one row
    expected = F.col("sales_a").cast("double") * F.col("sales_b")
    return pairs.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "sales_together", "sales_a", "sales_b",
        (F.col("sales_together").cast("double") * F.col("all_sales") / expected).alias("lift"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_products_bought_together(warehouse_sales(RawTables(spark, base_dir)).select("sale_id", "product_id"))
