"""Consecutive surrogate keys without a single-task global sort.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
is neither consecutive nor stable between runs. Instead rows are bucketed by
(group, a fixed-width range of the leading integer id); bucket sizes are
counted (a small table), turned into starting offsets by prefix sums, and rows
are numbered inside their bucket. The result equals
``row_number() OVER (ORDER BY group, order_cols)`` plus ``start - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 4096


def assign_sequential_keys(
    df: DataFrame,
    key_name: str,
    group_col: str,
    order_cols: Sequence[str],
    start=1,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Number rows consecutively by (``group_col``, ``order_cols``) from ``start``.

    ``group_col`` is a coarse, low-cardinality ordering column (a load date);
    the first of ``order_cols`` must be an integer id. ``start`` may be a
    column, e.g. the current maximum key of a table plus one.
    """
    lead = order_cols[0]
    bucketed = df.withColumn("_kbucket", F.floor(F.col(lead) / F.lit(bucket_width)).cast("long"))
    counts = bucketed.groupBy(group_col, "_kbucket").agg(F.count(F.lit(1)).alias("_n"))
    # Offsets inside a group: prefix sum over its buckets (one window partition per group).
    within = Window.partitionBy(group_col).orderBy("_kbucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_boff", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # Offsets of whole groups: prefix sum over one row per group (a handful of load dates).
    totals = counts.groupBy(group_col).agg(F.sum("_n").alias("_gn"))
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group_col, F.coalesce(F.sum("_gn").over(before), F.lit(0)).alias("_goff"))
    offsets = counts.join(totals, group_col).select(
        group_col, "_kbucket", (F.col("_goff") + F.col("_boff")).alias("_off")
    )
    inside = Window.partitionBy(group_col, "_kbucket").orderBy(*order_cols)
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (
        bucketed.join(offsets, [group_col, "_kbucket"])
        .withColumn(
            key_name,
            (F.col("_off") + F.row_number().over(inside) + start_col - 1).cast("long"),
        )
        .drop("_kbucket", "_off")
    )
