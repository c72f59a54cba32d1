"""The stored warehouse, kept current night by night.

A night's landed rows are checked, merged into the stored tables and logged
once. All tables of a commit, their rejected rows and their report become
visible together, so a restart never sees half a night: it goes on at the
first night that is not yet stored. After a pause, many nights can be applied
in one commit; the result and the report are the same as one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.upsert import replay_upserts, upsert
from vitrine.plans.schema import broken_rules
from vitrine.plans.silver import calendar_from
from vitrine.plans.warehouse import LOADS, Load, accepted, batch_day, quarantined_rows
from vitrine.session import scratch_dir, write_once
from vitrine.sources.raw import RawTables
from vitrine.sources.store import TableStore, Version

REPORT = "load_report"


def landed_nights(raw: RawTables) -> list[dt.date]:
    """Every night on which one of the loads' tables received rows: one date a day, at most."""
    days = [getattr(raw, load.landing).select(batch_day().alias("night")) for load in LOADS.values()]
    return [r.night for r in reduce(DataFrame.union, days).distinct().orderBy("night").collect()]


def merge_nights(stored: DataFrame | None, load: Load, checked: DataFrame, next_key: int) -> DataFrame:
    """A stored table after the accepted versions of later nights."""
    key = load.columns[0]
    rules = dict(keys=load.keys, batch_col="_batch", last_order=load.last_order, update_cols=load.updated, first_cols=load.first)
    if stored is None:
        return replay_upserts(load.values(checked), **rules, key_name=key, key_order=load.keys).select(*load.columns)
    changes = replay_upserts(load.values(checked), **rules, keep_first_batch=True)
    merged = upsert(stored, changes, load.keys, load.updated, load.first, key_name=key, key_order=load.keys,
                    next_key=next_key, batch_col="_first_batch")
    return merged.select(*load.columns)


def report_nights(name: str, load: Load, checked: DataFrame, stored: DataFrame | None, row_count: int) -> DataFrame:
    """Per night: keys stored for the first time, keys offered again, keys with a rejected version, rows in the table."""
    good = F.size("reasons") == 0 if "reasons" in checked.columns else F.lit(True)
    seen = checked.groupBy(*load.keys, "_batch").agg(F.max(good).alias("_good"), F.max(~good).alias("_bad"))
    if stored is None:
        seen = seen.withColumn("_known", F.lit(False))
    else:
        known = stored.select(*load.keys, F.lit(True).alias("_known"))
        seen = seen.join(known, list(load.keys), "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    first = F.min(F.when(F.col("_good"), F.col("_batch"))).over(Window.partitionBy(*load.keys))
    new = F.col("_good") & ~F.col("_known") & (F.col("_batch") == F.col("_first"))
    nights = seen.withColumn("_first", first).groupBy(F.col("_batch").alias("load_date")).agg(
        F.count_if(new).alias("inserted"), F.count_if(F.col("_good") & ~new).alias("updated"), F.count_if("_bad").alias("rejected"))
    # One row per night, so a single running window is small.
    total = F.sum("inserted").over(Window.orderBy("load_date")) + F.lit(row_count)
    return nights.select("load_date", F.lit(name).alias("table_name"), "inserted", "updated", "rejected", total.alias("row_count"))


def load_nights(store: TableStore, raw: RawTables, name: str, until: dt.date, readings: Callable[[], DataFrame]) -> list[Version]:
    """Write everything one table's nights up to a date bring; an error leaves the table as it was.

    ``readings`` gives the checked stock readings of all nights not yet stored.
    """
    load, now, run = LOADS[name], store.current().get(name), until.isoformat()
    since = now.upto if now else None
    landed = getattr(raw, load.landing)
    new = batch_day() <= F.lit(until) if since is None else batch_day().between(F.lit(since + dt.timedelta(days=1)), F.lit(until))
    if name == "fact_stock":
        versions = lambda: readings().where(F.col("_batch") <= F.lit(until)).where(
            F.lit(since is None) | (F.col("_batch") > F.lit(since)))
    else:
        versions = lambda: load.versions(raw, landed.where(new))
    # Written once, because the merge, the quarantine and the report all read it.
    offered = store.write(f"{name}_versions", versions, run)
    if offered.error:
        return [Version(name, run, None, upto=since, error=offered.error)]
    checked = store.open(offered)
    stored, rows = store.read(name), now.row_count if now else 0
    written = [
        store.write(name, lambda: merge_nights(stored, load, checked, rows + 1), run, lambda t: broken_rules(t, name), upto=until),
        store.write(REPORT, lambda: report_nights(name, load, checked, stored, rows), run, added=True),
    ]
    if "reasons" in checked.columns:
        written.append(store.write(f"{name}_rejected", lambda: quarantined_rows(checked, load.keys), run, added=True))
    errors = [v.error for v in written if v.error]
    return [Version(name, run, None, upto=since, error=errors[0])] if errors else written


def update_warehouse(spark: SparkSession, base_dir: str, root: str, nights_at_once: int = 1) -> TableStore:
    """Apply every landed night that the warehouse under ``root`` does not have yet.

    Each commit covers ``nights_at_once`` nights: the calendar first, then the
    dimensions, then the facts. Nights already stored are not read again. A
    table that fails keeps its previous version, its error is in the log, and
    the next commit offers it the missing nights again.
    """
    raw, store = RawTables(spark, base_dir), TableStore(spark, root)
    current = store.current()
    stored_until = [current[name].upto if name in current else dt.date.min for name in LOADS]
    nights = [n for n in landed_nights(raw) if n > min(stored_until)]
    stock_until = current["fact_stock"].upto if "fact_stock" in current else None

    # A reading's moves depend on the readings before it, of any night. So they are worked out once, not for each commit.
    @cache
    def readings() -> DataFrame:
        load = LOADS["fact_stock"]
        versions = load.versions(raw, getattr(raw, load.landing))
        return write_once(versions.where(F.col("_batch") > F.lit(stock_until)) if stock_until else versions, "stock-versions")

    @cache
    def calendar() -> DataFrame:
        return write_once(calendar_from(raw), "calendar")

    for k in range(0, len(nights), nights_at_once):
        until = nights[k:k + nights_at_once][-1]
        written = [store.write("dim_date", calendar, until.isoformat(), lambda t: broken_rules(t, "dim_date"), upto=until)]
        current = store.current()
        behind = [name for name in LOADS if name not in current or current[name].upto < until]
        for kind in ("dim", "fact"):
            # Tables of a kind do not depend on each other; their jobs share the cluster.
            with ThreadPoolExecutor(len(LOADS)) as pool:
                for part in pool.map(lambda name: load_nights(store, raw, name, until, readings), [n for n in behind if n.startswith(kind)]):
                    written += part
        store.publish(written)
    return store


def warehouse_nightly_update(spark: SparkSession, base_dir: str, nights_at_once: int = 400) -> DataFrame:
    """Bring a new warehouse up to date, and report per night and table what it stored."""
    return update_warehouse(spark, base_dir, scratch_dir(spark, "warehouse"), nights_at_once).read(REPORT)
