"""Newer-wins upserts on plain Parquet tables.

Parquet has no MERGE, so an upsert is a full outer join of the stored table
and an incoming batch on the business key, with one ``when`` per column. Join
sides are marked with flags rather than tested with ``coalesce``, so an
incoming null still overwrites a stored value.

``replay_upserts`` is the bulk form: the state after applying many batches in
order, computed in one aggregation instead of one join per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.keys import assign_sequential_keys


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    keep_cols: Sequence[str] = (),
    newer_by: str | None = None,
    key_name: str | None = None,
    key_order: Sequence[str] | None = None,
    next_key: int | None = None,
    batch_col: str | None = None,
) -> DataFrame:
    """Apply one batch to a stored table.

    * a key missing from ``target`` is inserted with all batch columns;
    * a key present in both takes ``update_cols`` from the batch and keeps
      ``keep_cols`` (and its surrogate key) from the target; with ``newer_by``
      it changes only when the batch value of that column is strictly greater;
    * a stored key absent from the batch stays as it is.

    New rows get surrogate keys ``key_name`` after the current maximum (or from
    ``next_key`` when the caller tracks it), in ``key_order``. ``batch`` must
    hold one row per key. It may stand for several nights at once: then
    ``batch_col`` names the night each key came first, and new keys are
    numbered night by night.
    """
    t = target.withColumn("_in_t", F.lit(True))
    b = batch.withColumn("_in_b", F.lit(True))
    t_cols = [c for c in target.columns if c not in keys]
    b_cols = [c for c in batch.columns if c not in keys]
    tj = t.select(*keys, "_in_t", *[F.col(c).alias(f"_t_{c}") for c in t_cols])
    bj = b.select(*keys, "_in_b", *[F.col(c).alias(f"_b_{c}") for c in b_cols])
    j = tj.join(bj, list(keys), "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    if newer_by is not None:
        replace = in_t & in_b & (F.col(f"_b_{newer_by}") > F.col(f"_t_{newer_by}"))
    else:
        replace = in_t & in_b
    out: list[Column] = [F.col(k) for k in keys]
    for c in t_cols:
        if c == key_name:
            continue
        if c in update_cols and c in b_cols:
            out.append(
                F.when(~in_t, F.col(f"_b_{c}")).when(replace, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
            )
        elif c in b_cols:
            out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    group = F.col(f"_b_{batch_col}") if batch_col else F.lit(0)
    merged = j.select(*out, group.alias("_group"), (~in_t).alias("_new"), F.col(f"_t_{key_name}").alias("_old_key") if key_name else F.lit(None).alias("_old_key"))
    if key_name is None:
        return merged.drop("_group", "_new", "_old_key")
    if next_key is not None:
        start = target.sparkSession.range(1).select(F.lit(next_key).cast("long").alias("_start"))
    else:
        start = target.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("_max")).select((F.col("_max") + 1).alias("_start"))
    # One-row table attached by an equi-join on a constant: the next free key.
    start = start.withColumn("_g", F.lit(0))
    new_rows = merged.where("_new").withColumn("_g", F.lit(0)).join(F.broadcast(start), "_g")
    order = list(key_order or keys)
    new_rows = assign_sequential_keys(new_rows, key_name, "_group", order, start=F.col("_start")).drop("_start", "_g")
    old_rows = merged.where(~F.col("_new")).withColumn(key_name, F.col("_old_key"))
    cols = [key_name, *[c for c in target.columns if c != key_name]]
    return old_rows.select(*cols).unionByName(new_rows.select(*cols))


def replay_upserts(
    rows: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    last_order: Sequence[str],
    update_cols: Sequence[str],
    first_cols: Sequence[str] = (),
    key_name: str | None = None,
    key_order: Sequence[str] | None = None,
    keep_first_batch: bool = False,
) -> DataFrame:
    """Final state of a table after applying every batch of ``rows`` in order.

    Each key takes ``update_cols`` from its row that is greatest by
    ``last_order`` (the last applied version) and ``first_cols`` from its row
    that is least by ``(batch_col, rest of last_order descending)`` (the
    inserting version; the rest of ``last_order`` must be numeric). Surrogate keys are numbered consecutively from 1 by (first batch,
    ``key_order``), which is what inserting each batch's new keys in order
    gives. One aggregation per key; no per-batch loop. ``keep_first_batch``
    adds the column ``_first_batch``.
    """
    # Ties on ``last_order`` between different versions go to the greater content
    # hash, so the choice is the same in every attempt of a task.
    last_ord = F.struct(*[F.col(c) for c in last_order], F.xxhash64(*[F.col(c) for c in update_cols]))
    aggs = [F.max_by(F.struct(*[F.col(c) for c in update_cols]), last_ord).alias("_last")]
    if first_cols:
        desc_parts = [F.col(batch_col)] + [-F.col(c) for c in last_order if c != batch_col]
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first_cols]), F.struct(*desc_parts)).alias("_first"))
    aggs.append(F.min(batch_col).alias("_first_batch"))
    state = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_last.{c}").alias(c) for c in update_cols]]
    cols += [F.col(f"_first.{c}").alias(c) for c in first_cols]
    state = state.select(*cols, "_first_batch")
    if key_name is not None:
        state = assign_sequential_keys(state, key_name, "_first_batch", list(key_order or keys))
    return state if keep_first_batch else state.drop("_first_batch")
