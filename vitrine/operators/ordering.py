"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. For
orderings over a growing table the rows are cut into ranges at approximate
quantiles of the ordering value; range totals (one row per range) get a prefix
sum, and each range computes its own running total in parallel. Equal values
always fall in the same range, so ties behave exactly as in one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 256


def _with_ranges(df: DataFrame, value_col: str, descending: bool, ranges: int) -> DataFrame:
    key = F.col(value_col).cast("double")
    key = -key if descending else key
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.approx_percentile(key, cuts, 10000).alias("_bounds")).withColumn("_g", F.lit(0))
    # The bounds are one row of ``ranges - 1`` numbers: a proven-small broadcast.
    with_bounds = df.withColumn("_key", key).withColumn("_g", F.lit(0)).join(F.broadcast(bounds), "_g")
    rng = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_key")))
    return with_bounds.withColumn("_range", F.when(F.col("_key").isNull(), F.lit(ranges)).otherwise(rng)).drop(
        "_bounds", "_g", "_key"
    )


def running_total_before(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    out_col: str,
    tiebreak: Sequence[str] = (),
    descending: bool = True,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Sum of ``weight_col`` over the rows strictly before each row.

    Rows are ordered by ``value_col`` (descending by default, nulls last) and
    then by ``tiebreak`` ascending.
    """
    r = _with_ranges(df, value_col, descending, ranges)
    totals = r.groupBy("_range").agg(F.sum(weight_col).alias("_rw"))
    before_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_rw").over(before_ranges), F.lit(0)).alias("_roff"))
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    inside = Window.partitionBy("_range").orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    return (
        r.join(offsets, "_range")
        .withColumn(out_col, F.col("_roff") + F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
        .drop("_range", "_roff")
    )


def global_rank(df: DataFrame, value_col: str, out_col: str, descending: bool = True, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """SQL ``rank()`` over the whole table by one column: equal values share a rank, the next skips."""
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_total_before(counts, value_col, "_cnt", "_before", descending=descending, ranges=ranges)
    ranked = ranked.select(F.col(value_col).alias("_rv"), (F.col("_before") + 1).cast("int").alias(out_col))
    joined = df.join(ranked, df[value_col].eqNullSafe(ranked["_rv"]), "left")
    return joined.select(*[df[c] for c in df.columns], out_col)


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, earlier: DataFrame | None = None
) -> DataFrame:
    """Greatest ``value_col`` over rows whose ``order_col`` (a timestamp) is strictly smaller.

    ``earlier`` adds rows of the same two columns that count but are not
    returned. Rows are first reduced to one per instant, so a load that lands
    all at once is no larger than one row. Instants are blocked by hour: block
    maxima (one row per hour) get a running maximum, and each block computes
    its own strictly-earlier maximum in parallel.
    """
    rows = df.select(order_col, value_col)
    if earlier is not None:
        rows = rows.unionByName(earlier.select(order_col, value_col))
    t = rows.groupBy(order_col).agg(F.max(value_col).alias("_v")).withColumn("_blk", F.date_trunc("hour", F.col(order_col)))
    blocks = t.groupBy("_blk").agg(F.max("_v").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(before).alias("_prev_blocks"))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in_block", F.max("_v").over(inside)).join(F.broadcast(blocks), "_blk")
    return df.join(t.select(order_col, F.greatest("_prev_blocks", "_in_block").alias(out_col)), order_col)
