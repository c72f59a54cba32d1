"""Routines that append to stored tables and go on where they stopped.

The incremental sales load appends a night's lines, the stock snapshot a day's
stock. Each commit names the last night or day it covers; the next run starts
after it, so a stopped run loses nothing and a repeated one adds nothing.
After a pause, many nights or days can go into one commit with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.routines import (
    INCREMENTAL_COLUMNS, MARK_FLOOR, SNAPSHOT_COLUMNS, build_daily_stock_snapshot, expand_segments,
    replay_incremental_sales, snapshot_readings, snapshot_segments,
)
from vitrine.session import scratch_dir
from vitrine.sources.raw import RawTables
from vitrine.sources.store import TableStore, Version

SALES, SALES_RUNS, SNAPSHOT = "incremental_sales", "incremental_sales_runs", "daily_stock_snapshot"
ONE_DAY = dt.timedelta(days=1)


def publish_or_stop(store: TableStore, versions: list[Version]) -> None:
    """Publish a commit's tables together; an error is logged and ends the run, as later rows build on earlier ones."""
    failed = [v for v in versions if v.error]
    store.publish(failed or versions)
    if failed:
        raise RuntimeError(f"{failed[0].name}: {failed[0].error}")


def append_sales_nights(store: TableStore, raw: RawTables, nights_at_once: int = 1) -> None:
    """Append the live lines of every landed night that is not stored yet, reading only those nights' rows."""
    stored, landed = store.current().get(SALES), raw.checkouts
    midnight = lambda day: F.lit(day).cast("timestamp_ntz")
    if stored:
        landed = landed.where(F.col("_ingested_at") >= midnight(stored.upto + ONE_DAY))
    # One date a night.
    nights = [r.night for r in landed.select(F.to_date("_ingested_at").alias("night")).distinct().orderBy("night").collect()]
    mark = store.read(SALES_RUNS).agg(F.max("new_mark").cast("string")).first()[0] if stored else MARK_FLOOR
    for k in range(0, len(nights), nights_at_once):
        first, until = nights[k], nights[k:k + nights_at_once][-1]
        rows = landed.where((F.col("_ingested_at") >= midnight(first)) & (F.col("_ingested_at") < midnight(until + ONE_DAY)))
        lines, runs = replay_incremental_sales(rows, raw.product_catalog, mark=mark)
        written = [store.write(name, lambda: table, until.isoformat(), added=True, upto=until) for name, table in ((SALES, lines), (SALES_RUNS, runs))]
        publish_or_stop(store, written)
        mark = store.open(written[1]).agg(F.max("new_mark").cast("string")).first()[0]


def append_snapshot_days(store: TableStore, raw: RawTables, days_at_once: int = 1) -> None:
    """Append the stock of every day up to the last reading that has no snapshot yet.

    Openings come from the stored snapshot of the day before. A reading that
    landed after its day was stored counts from the first new day on.
    """
    span = snapshot_readings(raw.stock_readings, raw.product_catalog).agg(F.min("_day").alias("first"), F.max("_day").alias("last")).first()
    stored = store.current().get(SNAPSHOT)
    day = stored.upto + ONE_DAY if stored else span.first
    while span.last is not None and day <= span.last:
        until = min(day + ONE_DAY * (days_at_once - 1), span.last)
        # The newest commit holds the day before.
        previous = store.open(stored).where(F.col("snapshot_date") == F.lit(stored.upto)) if stored else None
        segments = snapshot_segments(raw.stock_readings, raw.product_catalog, day, until, previous)
        stored = store.write(SNAPSHOT, lambda: expand_segments(segments), until.isoformat(), added=True, upto=until)
        publish_or_stop(store, [stored])
        day = until + ONE_DAY


def incremental_sales_load(spark: SparkSession, base_dir: str, nights_at_once: int = 10_000) -> DataFrame:
    """The lines that the incremental load has appended to a new table after all landed nights."""
    raw, store = RawTables(spark, base_dir), TableStore(spark, scratch_dir(spark, "incremental-sales"))
    append_sales_nights(store, raw, nights_at_once)
    lines = store.read(SALES)
    return (replay_incremental_sales(raw.checkouts, raw.product_catalog)[0] if lines is None else lines).select(*INCREMENTAL_COLUMNS)


def incremental_sales_runs(spark: SparkSession, base_dir: str, nights_at_once: int = 10_000) -> DataFrame:
    """Per night of the incremental load: rows inserted, and the mark before and after."""
    raw, store = RawTables(spark, base_dir), TableStore(spark, scratch_dir(spark, "incremental-sales"))
    append_sales_nights(store, raw, nights_at_once)
    runs = store.read(SALES_RUNS)
    return replay_incremental_sales(raw.checkouts, raw.product_catalog)[1] if runs is None else runs


def daily_stock_snapshot(spark: SparkSession, base_dir: str, days_at_once: int = 10_000) -> DataFrame:
    """Every day's stock, appended to a new table up to the last reading."""
    raw, store = RawTables(spark, base_dir), TableStore(spark, scratch_dir(spark, "stock-snapshot"))
    append_snapshot_days(store, raw, days_at_once)
    days = store.read(SNAPSHOT)
    return (build_daily_stock_snapshot(raw.stock_readings, raw.product_catalog) if days is None else days).select(*SNAPSHOT_COLUMNS)
