"""Pairs of products, with one sale too large for a single task's share."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from vitrine.plans.baskets import build_products_bought_together


def test_all_pairs_of_small_and_large_sales(spark):
    # Made-up sales: 200 products at once, an ordinary sale, one product twice, and a sale of one.
    sales = {1: list(range(200)), 2: [5, 3, 199, 3], 3: [3, 3], 4: [64, 5, 3]}
    lines = spark.createDataFrame([(s, p) for s, products in sales.items() for p in products], "sale_id long, product_id long")
    pairs = Counter(pair for products in sales.values() for pair in combinations(sorted(set(products)), 2))
    single = Counter(p for products in sales.values() for p in set(products))
    got = {(r.product_a, r.product_b): r[2:] for r in build_products_bought_together(lines).collect()}
    assert got == {(a, b): (n, single[a], single[b], n * 4 / (single[a] * single[b])) for (a, b), n in pairs.items()}


def test_a_sale_of_three_thousand_products_keeps_every_pair(spark):
    lines = spark.range(3000).select(F.lit(1).alias("sale_id"), F.col("id").alias("product_id"))
    got = build_products_bought_together(lines).agg(F.count("*").alias("n"), F.sum("product_b").alias("b"), F.max("lift").alias("lift")).first()
    assert got == (3000 * 2999 // 2, sum(b * b for b in range(3000)), 1.0)
