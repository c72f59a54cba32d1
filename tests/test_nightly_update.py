"""The stored warehouse: whole commits, checks before publishing, one report row per night and table."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import normalized
from vitrine.plans import nightly_update, pipeline, warehouse
from vitrine.plans.warehouse import LOADS
from vitrine.session import scratch_dir
from vitrine.sources.raw import RawTables


@pytest.fixture(scope="module")
def updated(spark, sf0001):
    """A warehouse brought up to date in commits of 300 nights."""
    return nightly_update.update_warehouse(spark, sf0001, scratch_dir(spark, "nightly-test"), 300)


@pytest.mark.parametrize("name", list(LOADS))
def test_stored_tables_end_as_their_replays(spark, sf0001, updated, name):
    replayed = getattr(warehouse, f"upsert_{name}")(spark, sf0001)
    assert normalized(updated.read(name).select(*replayed.columns).collect()) == normalized(replayed.collect())


def test_report_follows_the_stored_keys(spark, sf0001, updated):
    report = updated.read(nightly_update.REPORT)
    assert report.groupBy("load_date", "table_name").count().where("count > 1").isEmpty()
    for name, load in LOADS.items():
        rows = report.where(F.col("table_name") == name).orderBy("load_date").collect()
        total = 0
        for r in rows:
            total += r.inserted
            assert r.row_count == total
        assert total == updated.read(name).count()
        landed = spark.read.parquet(f"{sf0001}/{load.landing}.parquet")
        assert [r.load_date for r in rows] == [r[0] for r in landed.select(F.to_date("_ingested_at")).distinct().orderBy(1).collect()]
        versions = landed.select("id", F.to_date("_ingested_at").alias("night")).distinct()
        if name.startswith("dim"):
            assert sum(r.inserted + r.updated for r in rows) == versions.count() and not any(r.rejected for r in rows)


def test_nights_one_by_one_or_together_and_never_twice(spark, sf0001, updated):
    table = lambda store: normalized(store.read(nightly_update.REPORT).collect())
    folder = updated.root
    before, log = table(updated), updated._log().count()
    again = nightly_update.update_warehouse(spark, sf0001, folder, 300)
    assert table(again) == before and again._log().count() == log
    together = nightly_update.update_warehouse(spark, sf0001, scratch_dir(spark, "nightly-test"), 10_000)
    assert table(together) == before


def test_stock_moves_are_worked_out_once_for_several_commits(spark, sf0001, monkeypatch):
    load, calls = LOADS["fact_stock"], []
    counted = replace(load, versions=lambda raw, rows: calls.append(1) or load.versions(raw, rows))
    nights = nightly_update.landed_nights(RawTables(spark, sf0001))
    monkeypatch.setattr(nightly_update, "LOADS", {"fact_stock": counted})
    monkeypatch.setattr(nightly_update, "landed_nights", lambda raw: [nights[len(nights) // 2], nights[-1]])
    store = nightly_update.update_warehouse(spark, sf0001, scratch_dir(spark, "nightly-test"))
    assert len(calls) == 1 and store.current()["fact_stock"].upto == nights[-1]


def test_a_quarantine_and_its_load_share_the_checked_rows(spark, sf0001):
    raw = RawTables(spark, sf0001)
    checked = pipeline.checked_once(raw)
    for builders in (pipeline.quarantine_builders(checked), pipeline.warehouse_builders(raw, checked)):
        assert not [f for f in builders["fact_stock"]().inputFiles() if "stock_readings" in f]
    assert checked("fact_stock") is checked("fact_stock")
