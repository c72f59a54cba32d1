"""Plan properties: no Python in the hot path, pruned scans, partition pruning, and view invariants."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from vitrine.plans import analytics
from vitrine.sources import bronze


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_views_run_without_python_and_read_only_needed_columns(spark, sf001):
    for df in (analytics.weekly_sales(spark, sf001), analytics.store_performance(spark, sf001)):
        plan = physical(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        scans = [s for s in re.findall(r"FileScan parquet [^\n]*", plan) if "checkouts.parquet" in s]
        assert scans
        for s in scans:
            assert "predicted_delivery" not in s and "delivered_at" not in s


def test_latest_snapshot_prunes_older_partitions(spark, sf001):
    df = bronze.latest_snapshot(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull" in plan


def test_views_agree_on_total_revenue(spark, sf001):
    totals = [
        analytics.weekly_sales(spark, sf001).agg(F.sum("revenue")).first()[0],
        analytics.store_performance(spark, sf001).agg(F.sum("revenue")).first()[0],
        analytics.top_categories(spark, sf001).agg(F.sum("revenue")).first()[0],
        analytics.top_products(spark, sf001).agg(F.sum("revenue")).first()[0],
    ]
    assert len(set(totals)) == 1 and totals[0] is not None
