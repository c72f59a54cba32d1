"""The bulk replays equal applying each nightly batch in order with the incremental upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import Window

import builders as b
from vitrine.operators.keys import assign_sequential_keys
from vitrine.operators.upsert import upsert
from vitrine.plans.warehouse import replay_dim_customer, replay_dim_store
from vitrine.sources.schemas import SHOPPERS, SHOPS

D1 = dt.datetime(2024, 3, 1, 0, 10)
D2 = dt.datetime(2024, 3, 2, 0, 10)
D3 = dt.datetime(2024, 3, 4, 0, 10)


def _shops(spark):
    # Made-up stores: 5 is renamed on day 2, 3 arrives on day 2, 9 on day 3, one row repeated.
    rows = [
        (5, "Loja Cinco", "Rua 5", None, None, None, None, D1, 0),
        (8, "Loja Oito ", "Rua 8", None, None, None, None, D1, 1),
        (5, "Loja Cinco Nova", "Rua 5b", None, None, None, None, D2, 2),
        (3, "Loja Tres", "Rua 3", None, None, None, None, D2, 3),
        (3, "Loja Tres", "Rua 3", None, None, None, None, D2, 4),
        (9, "Loja Nove", None, None, None, None, None, D3, 5),
        (8, "Loja Oito", "Rua 8", None, None, None, None, D3, 6),
    ]
    return spark.createDataFrame(rows, SHOPS)


def _apply_nightly(spark, rows, key_cols, update_cols, keep_cols, key_name):
    table = None
    for day in sorted({r[0] for r in rows.select(F.to_date("_ingested_at")).collect()}):
        batch = rows.where(F.to_date("_ingested_at") == F.lit(day))
        batch = batch.withColumn("_r", F.row_number().over(Window.partitionBy(*key_cols).orderBy(F.col("_row_pos").desc())))
        batch = batch.where("_r = 1").drop("_r", "_row_pos", "_ingested_at")
        if table is None:
            table = assign_sequential_keys(batch.withColumn("_g", F.lit(0)), key_name, "_g", key_cols).drop("_g")
        else:
            table = upsert(table, batch, key_cols, update_cols, keep_cols, key_name=key_name, key_order=key_cols)
        table = spark.createDataFrame(table.collect(), table.schema)
    return table


def test_store_replay_equals_nightly_upserts(spark):
    shops = _shops(spark)
    rows = shops.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name"), F.col("address").alias("store_address"),
        F.col("_ingested_at").alias("loaded_at"), "_ingested_at", "_row_pos",
    )
    nightly = _apply_nightly(spark, rows, ["store_id"], ["store_name", "store_address", "loaded_at"], [], "store_sk")
    replay = replay_dim_store(shops)
    cols = ["store_sk", "store_id", "store_name", "store_address", "loaded_at"]
    assert sorted(nightly.select(*cols).collect()) == sorted(replay.select(*cols).collect())
    keys = {r.store_id: r.store_sk for r in replay.collect()}
    assert keys == {5: 1, 8: 2, 3: 3, 9: 4}


def test_customer_keeps_first_tax_id_but_takes_new_type(spark):
    # Made-up customer whose tax id changes from a personal to a company id.
    rows = [
        (1, "Ana", "12345678901", "a@x.example", None, "Rua", D1, 0),
        (1, "Ana Maria", "12345678000199", "b@x.example", None, "Rua", D2, 1),
    ]
    out = replay_dim_customer(spark.createDataFrame(rows, SHOPPERS)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.customer_sk, r.tax_id, r.customer_type, r.email, r.loaded_at) == (1, "12345678901", "Pessoa Jurídica", "b@x.example", D2)


def test_sequential_keys_equal_a_global_row_number(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") * 7919 % 100003).alias("k"), (F.col("id") % 5).alias("g")
    )
    keyed = assign_sequential_keys(df, "sk", "g", ["k"], bucket_width=64)
    expected = df.withColumn("sk", F.row_number().over(Window.orderBy("g", "k")))
    assert sorted(keyed.select("k", "g", "sk").collect()) == sorted(expected.select("k", "g", "sk").collect())


def test_upsert_guard_keeps_equal_or_older_rows(spark):
    schema = "id long, v string, loaded_at timestamp_ntz, sk long"
    target = spark.createDataFrame([(1, "a", D2, 1), (2, "b", D2, 2)], schema)
    batch = spark.createDataFrame(
        [(1, "older", D1), (2, "newer", D3), (3, "new", D1)], "id long, v string, loaded_at timestamp_ntz"
    )
    out = upsert(target, batch, ["id"], ["v", "loaded_at"], newer_by="loaded_at", key_name="sk").select(*target.columns).collect()
    assert sorted((r.id, r.v, r.sk) for r in out) == [(1, "a", 1), (2, "newer", 2), (3, "new", 3)]
    again = upsert(spark.createDataFrame(out, target.schema), batch, ["id"], ["v", "loaded_at"], newer_by="loaded_at", key_name="sk")
    assert sorted(again.select(*target.columns).collect()) == sorted(out)


def test_surviving_stock_version_keeps_its_own_moves(spark):
    # Made-up readings: 12 counts 4 after 10, then is corrected to null (rejected), so its first version stays.
    # Reading 13 is corrected from 9 to 7; reading 21 moves to another store with its correction.
    from vitrine.plans.warehouse import checked_stock_rows, replay_fact_stock
    from vitrine.sources.schemas import STOCK_READINGS

    rows = [
        (11, 1, 4107, 10, "2024-03-01", D1, 0), (12, 1, 4107, 4, "2024-03-01", D1, 1), (13, 1, 4107, 9, "2024-03-02", D2, 2),
        (12, 1, 4107, None, "2024-03-01", D2, 3), (13, 1, 4107, 7, "2024-03-02", D3, 4),
        (21, 2, 4107, 5, "2024-03-01", D1, 5), (21, 1, 4107, 6, "2024-03-01", D3, 6),
    ]
    checked = checked_stock_rows(spark.createDataFrame(rows, STOCK_READINGS), b.catalog(spark), b.shops(spark))
    got = {r.stock_id: (r.opening_qty, r.closing_qty, r.inflow, r.outflow, r.loaded_at) for r in replay_fact_stock(checked).collect()}
    assert got == {11: (0, 10, 0, 0, D1), 12: (10, 4, 0, 6, D1), 13: (0, 7, 0, 0, D3), 21: (7, 6, 0, 1, D3)}
