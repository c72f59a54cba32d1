"""The nightly job: land payloads, build the silver tables, load the warehouse.

Each stage keeps its tables in a store of its own under one root folder. A
table is written once and joins the store's log when it is whole and checked;
a restarted run with the same root and run time skips tables already there, so
a stop in the middle resumes at the first unfinished table. A failing table is
reported with its error, keeps its previous version, and the others still run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import silver, warehouse
from vitrine.plans.schema import broken_rules, duplicate_keys
from vitrine.session import path_exists, scratch_dir, use_utc, write_once
from vitrine.sources import bronze
from vitrine.sources.raw import RawTables
from vitrine.sources.store import TableStore

SILVER_TABLES = [
    ("dim_customer", "dimension"), ("dim_product", "dimension"), ("dim_store", "dimension"), ("dim_date", "dimension"),
    ("fact_sales", "fact"), ("fact_stock", "fact"), ("fact_transfers", "fact"),
]
WAREHOUSE_ORDER = ["dim_date", "dim_customer", "dim_store", "dim_product", "fact_stock", "fact_sales", "fact_transfers"]
SILVER_KEYS = {
    "dim_customer": ("customer_id", "tax_id"), "dim_store": ("store_id",), "dim_date": ("date_key",), "fact_sales": ("sale_id", "line_no"),
    "fact_stock": ("stock_id",), "fact_transfers": ("transfer_id", "line_no"),
}
FIRST_CALENDAR_LOAD_END = dt.date(2024, 6, 30)


def table_store(spark: SparkSession, root: str, stage: str) -> TableStore:
    """The published tables of one stage."""
    return TableStore(spark, f"{root}/{stage}")


def run_tables(
    spark: SparkSession,
    root: str,
    run: dt.datetime,
    stage: str,
    builders: Sequence[tuple[str, Callable[[], DataFrame]]],
    check: Callable[[DataFrame, str], str | None] | None = None,
) -> list[tuple]:
    """Build, check and publish each table in order; one status row per table.

    ``check`` gets the written table and its name, and returns what is wrong
    with it. The run time is also the tables' recorded write time.
    """
    store = table_store(spark, root, stage)
    done, out = store.finished(run.isoformat()), []
    for name, build in builders:
        version = done.get(name)
        if version is None:
            version = store.write(name, build, run.isoformat(), (lambda t: check(t, name)) if check else None,
                                  written_at=run.replace(tzinfo=None))
            store.publish([version])
        out.append((stage, name, version.row_count, "failed" if version.error else "ok", version.error))
    return out


def repeated_key(table: DataFrame, name: str) -> str | None:
    """An error text if a silver table holds a key twice; the catalogue may repeat products."""
    key = SILVER_KEYS.get(name)
    repeated = duplicate_keys(table, key).count() if key else 0
    return f"{name}: {repeated} repeated values of ({', '.join(key)})" if repeated else None


def silver_builders(raw: RawTables, run_ts: dt.datetime) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Table builders in build order; every row gets the run's ``loaded_at``."""
    stamp = F.lit(run_ts).cast("timestamp_ntz")

    def stamped(fn):
        return lambda: fn().withColumn("loaded_at", stamp)

    return [
        ("dim_customer", stamped(lambda: silver.build_dim_customer(raw.shoppers))),
        ("dim_product", lambda: silver.build_dim_product(raw.product_catalog, raw.product_groups)),
        ("dim_store", stamped(lambda: silver.build_dim_store(raw.shops))),
        ("dim_date", lambda: silver.calendar_from(raw, run_ts.date())),
        ("fact_sales", stamped(lambda: silver.build_fact_sales(raw.checkouts, raw.product_catalog))),
        ("fact_stock", stamped(lambda: silver.build_fact_stock(raw.stock_readings, raw.product_catalog))),
        ("fact_transfers", stamped(lambda: silver.build_fact_transfers(raw.relocations))),
    ]


def build_silver_table(spark: SparkSession, base_dir: str, root: str, name: str, run_ts: dt.datetime, save: bool = True) -> DataFrame:
    """Build one silver table by name (and, with ``save``, replace its stored copy); unknown names raise."""
    builders = dict(silver_builders(RawTables(spark, base_dir), run_ts))
    if name not in builders:
        raise ValueError(f"unknown silver table {name!r}; known: {sorted(builders)}")
    if save:
        error = run_tables(spark, root, run_ts, "silver", [(name, builders[name])], repeated_key)[0][4]
        if error:
            raise RuntimeError(error)
        return read_silver(spark, root, name, required=True)
    return builders[name]()


def read_silver(spark: SparkSession, root: str, name: str, required: bool = False) -> DataFrame | None:
    """A saved silver table; ``None`` when missing, unless ``required``, which raises."""
    table = table_store(spark, root, "silver").read(name)
    if table is None and required:
        raise FileNotFoundError(f"silver table {name!r} has not been built under {root}")
    return table


def build_silver(spark: SparkSession, base_dir: str, root: str, run_ts: dt.datetime) -> DataFrame:
    rows = run_tables(spark, root, run_ts, "silver", silver_builders(RawTables(spark, base_dir), run_ts), repeated_key)
    kinds = dict(SILVER_TABLES)
    return spark.createDataFrame(
        [(t, kinds[t], c, s, e) for _, t, c, s, e in rows],
        "table_name string, kind string, row_count bigint, status string, error string",
    )


def silver_table_statistics(spark: SparkSession, root: str, tables=SILVER_TABLES) -> DataFrame:
    """Per saved table: kind, rows, columns and MiB on storage, plus a TOTAL row.

    Missing tables are left out. File sizes come from a ``binaryFile`` listing
    that reads only paths and lengths.
    """
    parts, store = [], table_store(spark, root, "silver")
    saved = store.current()
    for name, kind in tables:
        if name not in saved or not saved[name].folder:
            continue
        table = store.open(saved[name])
        sizes = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(saved[name].folder).agg(
            F.sum("length").alias("_bytes")
        )
        counts = table.agg(F.count(F.lit(1)).alias("row_count")).withColumn("_g", F.lit(0))
        parts.append(
            counts.join(sizes.withColumn("_g", F.lit(0)), "_g").select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "row_count",
                F.lit(len(table.columns)).alias("column_count"),
                (F.col("_bytes") / (1024 * 1024)).alias("mebibytes"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, kind string, row_count bigint, column_count int, mebibytes double")
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    total = stats.agg(
        F.lit("TOTAL").alias("table_name"), F.lit(None).cast("string").alias("kind"), F.sum("row_count").alias("row_count"),
        F.sum("column_count").cast("int").alias("column_count"), F.sum("mebibytes").alias("mebibytes"),
    )
    return stats.unionByName(total)


# ----------------------------------------------------------------------------
# Warehouse
# ----------------------------------------------------------------------------

def load_calendar(spark: SparkSession, table_path: str, days: DataFrame, load_round: int) -> int:
    """Append the offered days whose key the stored calendar lacks; returns rows inserted.

    An empty offer is skipped; overlapping days neither fail nor change.
    """
    if days.isEmpty():
        return 0
    offered = days.withColumn("load_round", F.lit(load_round))
    new = offered
    if path_exists(spark, table_path):
        new = offered.join(spark.read.parquet(table_path).select("date_key"), "date_key", "left_anti")
    obs = Observation(f"calendar_load_{load_round}")
    new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table_path)
    return obs.get["rows"]


def _refuse(table: str, rejected: int) -> Callable[[], DataFrame]:
    def build() -> DataFrame:
        raise ValueError(f"{table}: {rejected} rows break the table's rules; previous version kept")

    return build


def checked_once(raw: RawTables) -> Callable[[str], DataFrame]:
    """Gives a fact's checked landing rows by name, written when first asked for: its quarantine and its load read them."""
    @cache
    def checked(name: str) -> DataFrame:
        load = warehouse.LOADS[name]
        return write_once(load.versions(raw, getattr(raw, load.landing)), f"checked/{name}")

    return checked


def warehouse_builders(raw: RawTables, checked: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    cal = silver.calendar_from(raw)
    return {
        "dim_date": lambda: cal.withColumn("load_round", F.lit(1)),
        "dim_customer": lambda: warehouse.replay_dim_customer(raw.shoppers),
        "dim_store": lambda: warehouse.replay_dim_store(raw.shops),
        "dim_product": lambda: warehouse.replay_dim_product(raw.product_catalog, raw.product_groups),
        "fact_stock": lambda: warehouse.replay_fact_stock(checked("fact_stock")),
        "fact_sales": lambda: warehouse.replay_fact_sales(checked("fact_sales")).select(*warehouse.FACT_SALES_WAREHOUSE_COLUMNS),
        "fact_transfers": lambda: warehouse.replay_fact_transfers(checked("fact_transfers")),
    }


def quarantine_builders(checked: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Rejected rows of each fact load, kept beside the warehouse table."""
    return {
        "fact_sales": lambda: warehouse.quarantined_rows(checked("fact_sales"), ["sale_id", "line_no"]),
        "fact_stock": lambda: warehouse.quarantined_rows(checked("fact_stock"), ["stock_id"]),
        "fact_transfers": lambda: warehouse.quarantined_rows(checked("fact_transfers"), ["transfer_id", "line_no"]),
    }


def load_warehouse(
    spark: SparkSession, base_dir: str, root: str, selection: Sequence[str] = (), on_violation: str = "reject",
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Load the selected tables (all when empty) in dependency order: calendar, dimensions, facts.

    Rejected fact rows go to ``quarantine/<table>`` beside the warehouse. With
    ``on_violation="fail"`` a fact with any rejected row is not written (its
    previous version stays) and is reported as failed. A load repeated with the
    same ``run_ts`` goes on after the tables it finished.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    raw = RawTables(spark, base_dir)
    checked = checked_once(raw)
    builders, quarantines = warehouse_builders(raw, checked), quarantine_builders(checked)
    chosen = set(selection) or set(WAREHOUSE_ORDER)
    todo = []
    for t in WAREHOUSE_ORDER:
        if t not in chosen:
            continue
        if t in quarantines:
            q = run_tables(spark, root, run_ts, "quarantine", [(t, quarantines[t])])[0]
            if on_violation == "fail" and q[2]:
                todo.append((t, _refuse(t, q[2])))
                continue
        todo.append((t, builders[t]))
    done = {t: (t, status, count, error) for _, t, count, status, error in run_tables(spark, root, run_ts, "warehouse", todo, broken_rules)}
    rows = [done.get(t, (t, "skipped", None, None)) for t in WAREHOUSE_ORDER]
    rows += [(t, "unknown", None, None) for t in selection if t not in builders]
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint, error string")


def nightly(spark: SparkSession, base_dir: str, root: str, run_ts: dt.datetime) -> DataFrame:
    """Land, transform and load under one run time; one status row per stage and table."""
    use_utc(spark)
    raw = RawTables(spark, base_dir)
    bronze_root = f"{root}/bronze"

    def land() -> DataFrame:
        bronze.write_snapshots(bronze.landing_rows(raw.api_payloads), bronze_root)
        return bronze.read_bronze(spark, bronze_root).groupBy("entity").agg(F.count(F.lit(1)).alias("row_count"))

    error = run_tables(spark, root, run_ts, "landing", [("entities", land)])[0][4]
    landed = table_store(spark, root, "landing").read("entities")
    rows = [("bronze", r["entity"], r["row_count"], "ok", None) for r in landed.collect()] if landed is not None else []
    if error:
        rows.append(("bronze", "entities", 0, "failed", error))
    for _, t, c, s, e in run_tables(spark, root, run_ts, "silver", silver_builders(raw, run_ts), repeated_key):
        rows.append(("silver", t, c, s, e))
    for r in load_warehouse(spark, base_dir, root, run_ts=run_ts).collect():
        rows.append(("warehouse", r["table_name"], r["row_count"], r["status"], r["error"]))
    return spark.createDataFrame(rows, "stage string, table_name string, row_count bigint, status string, error string")


def fetch_and_land(
    spark: SparkSession, base_url: str, bronze_root: str, run_ts: dt.datetime, entities=None, suffix: str = ""
) -> DataFrame:
    """Fetch the API's entity endpoints and land every good body as this run's snapshots.

    One failed endpoint does not stop the others. The replies are written once
    (as this run's payload table) before landing, so a body is fetched once
    even though landing reads it twice.
    """
    from vitrine.sources.rest import fetch_endpoints

    fetched = fetch_endpoints(spark, base_url, entities, suffix=suffix)
    payloads = fetched.select(
        F.xxhash64("entity", F.lit(run_ts)).alias("payload_id"), "entity",
        F.lit(run_ts).cast("timestamp_ntz").alias("run_at"), "fetched_at", F.col("attempts").alias("attempt"),
        "http_status", "error", F.col("payload").alias("body"),
    )
    replies = scratch_dir(spark, "replies")
    payloads.write.parquet(replies)
    return bronze.land_replies(spark.read.schema(payloads.schema).parquet(replies), bronze_root)


def expire_by_age(spark: SparkSession, root: str, run_ts: dt.datetime, days: int = 30) -> DataFrame:
    """Withdraw the silver tables written more than ``days`` days before the run.

    Whole tables expire, by their recorded write times. Returns each table's
    last write time and whether it expired.
    """
    run_ts = run_ts.replace(tzinfo=None)
    found = table_store(spark, root, "silver").expire(run_ts - dt.timedelta(days=days), run_ts.isoformat())
    rows = [(name, written, expired) for name, (written, expired) in sorted(found.items())]
    return spark.createDataFrame(rows, "table_name string, last_written timestamp_ntz, expired boolean")


# ----------------------------------------------------------------------------
# Runners: each writes under a fresh folder of the shared checkpoint folder.
# ----------------------------------------------------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def silver_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_silver(spark, base_dir, scratch_dir(spark, "silver"), _now())


def silver_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "silver")
    build_silver(spark, base_dir, root, _now())
    return silver_table_statistics(spark, root)


def load_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two calendar loads over overlapping ranges: days up to 2024-06-30, then all days."""
    use_utc(spark)
    table = f"{scratch_dir(spark, 'warehouse')}/dim_date"
    cal = silver.calendar_from(RawTables(spark, base_dir))
    load_calendar(spark, table, cal.where(F.col("full_date") <= F.lit(FIRST_CALENDAR_LOAD_END)), 1)
    load_calendar(spark, table, cal, 2)
    return spark.read.parquet(table)


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_warehouse(spark, base_dir, scratch_dir(spark, "warehouse"))


def nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return nightly(spark, base_dir, scratch_dir(spark, "nightly"), _now())


def retain_by_age(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Silver tables of a past run, of which only the dimensions were built again since: the facts expire."""
    root, run_ts = scratch_dir(spark, "silver"), _now()
    build_silver(spark, base_dir, root, run_ts - dt.timedelta(days=days + 1))
    builders = [b for b in silver_builders(RawTables(spark, base_dir), run_ts) if b[0].startswith("dim")]
    run_tables(spark, root, run_ts, "silver", builders, repeated_key)
    return expire_by_age(spark, root, run_ts, days)
