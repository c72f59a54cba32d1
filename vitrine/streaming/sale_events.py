"""Windows and sessions over a live stream of sales, with late sales dropped.

A sale is late when it happened long before the latest sale that had landed
before it. Spark's own watermark moves once per micro-batch, so what it drops
depends on how the stream is cut. Here the latest sale time seen so far is
stored with every batch, and each batch's sales are judged by the instant at
which they landed: any cut gives the same rows. Files have to arrive in
landing order.

Each batch leaves its new sales, what they add to the result, and the mark
for the next batch, all in folders of its own. A batch that runs again after a
stop replaces what it left before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.timestamps import parse_iso_timestamp
from vitrine.operators.versions import content_hash
from vitrine.session import scratch_dir
from vitrine.streaming.jobs import drop_behind_watermark, sale_value, sessions
from vitrine.streaming.sources import read_stream, read_written, run_available

MARKS = "_ingested_at timestamp_ntz, sale_time timestamp_ntz"
HOURS = "store_id long, window_start timestamp_ntz, window_end timestamp_ntz, sales long, revenue decimal(20,2)"
SESSIONS = "client_id long, session_start timestamp_ntz, session_end timestamp_ntz, sales long"


def new_sales(checkouts: DataFrame) -> DataFrame:
    """Each sale's first landed row, once, in the batch that brings it (``update`` output).

    The state keeps one small row per sale. A sale is new while the batch that
    brought its first row is also the one that brought its last.
    """
    rows = checkouts.select(
        "id", F.current_timestamp().alias("_arrived"),
        F.struct("_ingested_at", F.bitwise_not(content_hash(checkouts)).alias("tie")).alias("_order"),
        F.struct("_ingested_at", parse_iso_timestamp("sale_date").alias("sale_time"), "store_id", "client_id",
                 sale_value().alias("value")).alias("sale"),
    )
    sales = rows.groupBy("id").agg(
        F.min_by("sale", "_order").alias("sale"), F.min("_arrived").alias("_first"), F.max("_arrived").alias("_last"))
    return sales.where(F.col("_first") == F.col("_last")).select("id", "sale.*")


def next_marks(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """What later batches need of all events so far: the latest sale time up to the last landing instant, and before it.

    Both are kept because the next batch may go on with the same instant.
    """
    seen = events.select("_ingested_at", "sale_time").unionByName(earlier)
    last = seen.agg(F.max("_ingested_at").cast("string")).first()[0]
    at_last = F.col("_ingested_at") == F.lit(last).cast("timestamp_ntz")
    return seen.groupBy(at_last.alias("at_last")).agg(
        F.max("_ingested_at").alias("_ingested_at"), F.max("sale_time").alias("sale_time")).drop("at_last")


def settle_batch(root: str, key: str, delay: str, summarise: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` function: drop the batch's late sales and store what the others add."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch_id={batch_id}"
        # Read back, because the batch itself would go through the stream's state once per use.
        batch.where(F.col(key).isNotNull() & F.col("sale_time").isNotNull()).write.mode("overwrite").parquet(f"{root}/events/{folder}")
        events = spark.read.schema(batch.schema).parquet(f"{root}/events/{folder}")
        earlier = read_written(spark, f"{root}/marks/batch_id={batch_id - 1}", MARKS)
        summarise(drop_behind_watermark(events, delay, earlier)).write.mode("overwrite").parquet(f"{root}/parts/{folder}")
        next_marks(events, earlier).write.mode("overwrite").parquet(f"{root}/marks/{folder}")

    return run


def run_sales_stream(stream: DataFrame, root: str, key: str, delay: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Settle every file that has arrived; a later call goes on from there."""
    writer = new_sales(stream).writeStream.outputMode("update").foreachBatch(settle_batch(root, key, delay, summarise))
    run_available(writer, f"{root}/_checkpoint")


def hourly_revenue(events: DataFrame) -> DataFrame:
    hours = events.groupBy("store_id", F.window("sale_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("value").cast("decimal(20,2)").alias("revenue"))
    return hours.select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales", "revenue")


def session_parts(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    return sessions(events, gap).select("client_id", F.col("s.start").alias("session_start"), "session_end", "sales")


def store_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly revenue per store over all batches so far."""
    parts = read_written(spark, f"{root}/parts", HOURS)
    return parts.groupBy("store_id", "window_start", "window_end").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def shopper_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over all batches so far: parts that start before an earlier part has ended belong together."""
    parts = read_written(spark, f"{root}/parts", SESSIONS)
    by_start = Window.partitionBy("client_id").orderBy("session_start")
    ended = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_new", ended.isNull() | (F.col("session_start") >= ended))
    return parts.withColumn("_session", F.count_if("_new").over(by_start)).groupBy("client_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("sales").alias("sales"),
    ).drop("_session")


def stream_hourly_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly revenue per store; sales more than two hours behind the latest one are dropped."""
    root = scratch_dir(spark, "stream-hours")
    run_sales_stream(read_stream(spark, base_dir, "checkouts"), root, "store_id", "2 HOURS", hourly_revenue)
    return store_hours(spark, root)


def stream_shopper_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's purchases in sessions half an hour apart; sales more than a week behind the latest one are dropped."""
    root = scratch_dir(spark, "stream-sessions")
    run_sales_stream(read_stream(spark, base_dir, "checkouts"), root, "client_id", "7 DAYS", session_parts)
    return shopper_sessions(spark, root)
