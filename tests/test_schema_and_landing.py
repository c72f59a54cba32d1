"""Warehouse definitions, conformance checks, the fixed calendar and fetch-then-land."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.plans import pipeline, schema, silver
from vitrine.session import scratch_dir


def test_extended_calendar_spans_ten_years(spark):
    cal = silver.build_extended_calendar(spark)
    rows = cal.orderBy("full_date").collect()
    assert len(rows) == 3653
    assert rows[0].full_date == dt.date(2020, 1, 1) and rows[-1].full_date == dt.date(2029, 12, 31)
    first = rows[0]
    assert (first.day_name, first.month_name, first.is_weekend) == ("Wednesday", "January", False)
    saturday = [r for r in rows if r.full_date == dt.date(2020, 1, 4)][0]
    assert saturday.is_weekend and saturday.week_start == dt.date(2019, 12, 30)
    assert (saturday.quarter_start, saturday.year_start) == (dt.date(2020, 1, 1), dt.date(2020, 1, 1))


def test_conform_reports_nulls_overflow_and_long_text(spark):
    # Made-up transfer rows: one good, one with a long status and a null store.
    rows = [
        (1, 1, 20240105, 1, 2, 100, 5, "delivered"),
        (2, 1, 20240105, 1, None, 100, 5, "x" * 60),
    ]
    df = spark.createDataFrame(
        rows, "transfer_id long, line_no int, date_key int, from_store_id long, to_store_id long, product_id long, quantity int, status string"
    )
    out = {r.transfer_id: r for r in schema.conform(df, "fact_transfers").collect()}
    assert out[1].violations == []
    assert sorted(out[2].violations) == ["null:to_store_id", "too_long:status"]
    money = spark.createDataFrame([(1, Decimal("123456789.00"))], "sale_id long, revenue decimal(20,2)")
    got = schema.conform(money, "fact_sales").first().violations
    assert "overflow:revenue" in got and "null:store_id" in got


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, v string")
    assert [(r.id, r.rows) for r in schema.duplicate_keys(df, ["id"]).collect()] == [(1, 2)]


def test_setup_creates_typed_tables_and_views(spark):
    root = scratch_dir(spark, "setup-test")
    listing = {r.object_name: r for r in schema.setup_warehouse(spark, root).collect()}
    assert listing["fact_sales"].primary_key == ["sale_sk"] and listing["fact_sales"].business_key == ["sale_id", "line_no"]
    assert spark.read.parquet(f"{root}/fact_sales").schema["margin"].dataType.simpleString() == "decimal(5,2)"
    assert spark.sql("SELECT count(*) FROM weekly_sales").first()[0] == 0


def test_extract_and_land_from_file_endpoints(spark):
    folder = tempfile.mkdtemp(prefix="run-api-", dir="/tmp")
    # Made-up endpoint bodies: a record list, an envelope and an invalid body; "stock" is missing.
    bodies = {
        "customers": [{"id": 1, "name": "Ana"}, {"id": 2, "name": "Bia"}],
        "products": {"data": [{"id": 10, "name": "Cafe"}]},
        "sales": "invalid",
    }
    for entity, body in bodies.items():
        with open(os.path.join(folder, f"{entity}.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(body))
    root = scratch_dir(spark, "bronze-test")
    run = dt.datetime(2025, 6, 30)
    report = pipeline.fetch_and_land(
        spark, f"file://{folder}", root, run, entities=["customers", "products", "sales", "stock"], suffix=".json"
    )
    got = {r.entity: (r.attempts, r.status, r.records) for r in report.collect()}
    assert got == {"customers": (1, "landed", 2), "products": (1, "landed", 1), "sales": (1, "rejected", 0), "stock": (3, "failed", 0)}
    landed = spark.read.parquet(root).where(F.col("entity") == "customers").orderBy("record_pos").collect()
    assert [json.loads(r.record_json)["name"] for r in landed] == ["Ana", "Bia"]
    assert all(r._ingestion_timestamp == run for r in landed)


def test_warehouse_load_quarantines_or_fails(spark, sf0001):
    root = scratch_dir(spark, "load-test")
    status = {r.table_name: (r.status, r.row_count) for r in pipeline.load_warehouse(spark, sf0001, root).collect()}
    assert all(s == "ok" for s, _ in status.values())
    quarantine = pipeline.table_store(spark, root, "quarantine").read("fact_sales")
    assert quarantine.count() > 0 and quarantine.where(F.size("reasons") == 0).count() == 0
    strict = pipeline.load_warehouse(spark, sf0001, scratch_dir(spark, "load-test"), ["fact_sales", "nothing"], "fail")
    got = {r.table_name: r.status for r in strict.collect()}
    assert got["fact_sales"] == "failed" and got["dim_date"] == "skipped" and got["nothing"] == "unknown"


def test_retention_keeps_newest_and_second_run_removes_nothing(spark, sf001):
    from vitrine.sources import bronze
    from vitrine.sources.raw import RawTables

    root = scratch_dir(spark, "retain-test")
    bronze.write_snapshots(bronze.landing_rows(RawTables(spark, sf001).api_payloads), root)
    before = bronze.expired_snapshots(bronze.read_bronze(spark, root), keep=1).groupBy("entity").count().collect()
    first = {r.entity: (r.kept, r.removed) for r in bronze.retain_latest(spark, root, keep=1).collect()}
    assert first == {r.entity: (1, r["count"] - 1) for r in before}
    second = {r.entity: r.removed for r in bronze.retain_latest(spark, root, keep=1).collect()}
    assert set(second.values()) == {0}
    left = bronze.read_bronze(spark, root).groupBy("entity").agg(F.count_distinct("snapshot_id").alias("n")).collect()
    assert all(r.n == 1 for r in left)


def test_raw_export_writes_one_dataset_per_valid_payload(spark, sf001):
    from vitrine.sources import bronze
    from vitrine.sources.raw import RawTables

    root = scratch_dir(spark, "export-test")
    report = bronze.export_payloads(RawTables(spark, sf001).api_payloads, root).collect()
    for r in report:
        if r.written:
            data = spark.read.parquet(r.path)
            assert data.count() == r.record_count and "_ingestion_timestamp" not in data.columns
        else:
            assert r.path is None and r.record_count == 0


REPLIES = "payload_id long, entity string, run_at timestamp_ntz, fetched_at timestamp_ntz, attempt int, http_status int, error string, body string"
NIGHTS = [dt.datetime(2025, 6, d) for d in (1, 2, 3, 4)]


def _replies(spark, rows):
    # Made-up replies: (entity, night, attempt, status, body).
    return spark.createDataFrame([(i, e, NIGHTS[n], NIGHTS[n], a, s, None, b) for i, (e, n, a, s, b) in enumerate(rows)], REPLIES)


def test_only_the_reply_that_ends_the_attempts_lands(spark):
    from vitrine.sources import bronze

    two, one = '[{"id": 1}, {"id": 2}]', '[{"id": 3}]'
    replies = _replies(spark, [
        ("sales", 0, 1, 503, None), ("sales", 0, 2, 200, two), ("sales", 0, 3, 200, one), ("sales", 0, 2, 200, one),
        ("stock", 0, 2, 200, one), ("stores", 0, 1, 200, "[]"), ("stores", 0, 2, 200, one), ("receipts", 0, 1, 200, '[{"id"'), ("receipts", 0, 2, None, one),
        ("sales", 1, 3, 500, two), ("sales", 1, 4, 200, two), ("carriers", 1, 1, 200, one)])
    root = scratch_dir(spark, "replies-test")
    for _ in range(2):
        got = {(r.run_at.day, r.entity): (r.attempts, r.status, r.records) for r in bronze.land_replies(replies, root).collect()}
        assert got == {(1, "sales"): (2, "landed", 2), (1, "stock"): (2, "landed", 1), (1, "stores"): (1, "rejected", 0), (1, "receipts"): (3, "failed", 0),
                       (2, "sales"): (3, "failed", 0), (2, "carriers"): (1, "landed", 1)}
        assert bronze.read_bronze(spark, root).count() == 4


def test_alerts_on_failed_landings_and_changed_fields(spark):
    from vitrine.sources import bronze

    payloads = _replies(spark, [
        ("sales", 0, 1, 200, '[{"id": 1, "old": null}]'), ("sales", 1, 1, 200, '"invalid"'), ("sales", 1, 2, 503, None),
        ("sales", 2, 1, 200, '{"id": [1], "Zed": [2]}'), ("sales", 2, 1, 200, '[{"abc": 2}]'), ("sales", 2, 2, 200, "[]"), ("sales", 3, 1, 200, '[{"id": 1, "Zed": 1, "abc": 3}]')])
    root = scratch_dir(spark, "alerts-test")
    bronze.land(payloads, root)
    got = {(r.run_at.day, r.alert): r.details for r in bronze.build_landing_alerts(payloads, bronze.read_bronze(spark, root)).collect()}
    assert got == {(2, "not_landed"): ["null", "other"], (3, "partly_rejected"): ["empty"], (3, "fields_gone"): ["old"], (3, "fields_new"): ["Zed", "abc"]}
