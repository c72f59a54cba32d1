"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """The group of every linked node: columns node and root, the group's least node.

    `links` has the columns a and b. Each round points the larger neighbours
    of a node at its least neighbour, then the smaller ones, until every node
    points straight at its group's least node (Kiveris et al., "Connected
    Components in MapReduce and Beyond"). The number of rounds grows with the
    logarithm of the longest chain; every round is written out, so the plan
    does not grow.
    """
    edges = stage(_downward(links), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select("b", "low")
        edges = stage(_downward(smaller.union(low.select("a", "low")).toDF("a", "b")), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame):
    """Tells whether a round changed anything, without moving the links."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def linked_groups(members: DataFrame, similar: Callable[[DataFrame], DataFrame],
                  link_rest: Callable[[DataFrame], DataFrame] | None = None, parts: int = 1) -> DataFrame:
    """Groups of items joined by chains of similar pairs that share a bucket.

    `members` (bucket, item) says which buckets an item is in. `similar` takes
    candidate pairs (a, b) and returns those that are similar. The result has
    node and root for every item that is similar to another one. Any further
    column x of `members`, such as what an item has in common with a bucket,
    comes with the pairs as a_x and b_x; a pair then comes once for each bucket.

    A bucket of n items is not paired with itself. First each item is compared
    with the least and the greatest item of its buckets, which joins most of a
    large group. Buckets whose other items are then all in one group drop out.
    `link_rest` gets the items of the buckets that are left (bucket, item,
    root) and returns links that join all similar ones; without it, their items
    of different groups are compared. No similar pair of a bucket is missed.

    With `parts`, the buckets are gathered in so many parts one after another,
    so that the members take only a part of their disk at a time.
    """
    part = F.pmod(F.xxhash64("bucket"), F.lit(parts))
    shared = reduce(DataFrame.union, [
        stage(shared_buckets(members.filter(part == i) if parts > 1 else members), "shared-buckets") for i in range(parts)])

    more = [name for name in members.columns if name not in ("bucket", "item")]
    pair = lambda *items: [column for n, item in zip(("a", "b"), items) for column in (
        F.col(item).alias(n), *[F.col(x if item == "item" else f"{item}_{x}").alias(f"{n}_{x}") for x in more])]
    with_first = shared.filter("item > first").select(pair("first", "item"))
    with_last = shared.filter("first < item and item < last").select(pair("item", "last"))
    stars = stage(similar(with_first.union(with_last).distinct()), "stars")
    groups = components(stars)
    # The two ends of a bucket have been compared with all others.
    inner = shared.filter("first < item and item < last").join(groups.withColumnRenamed("node", "item"), "item", "left")
    placed = stage(inner.select("bucket", "item", F.coalesce("root", "item").alias("root"), *more), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    open_ = stage(placed.join(mixed.select("bucket").hint("merge"), "bucket"), "mixed-buckets")
    return components(stars.union(link_rest(open_) if link_rest else similar(_crossing(open_, more))))


def shared_buckets(members: DataFrame) -> DataFrame:
    """The buckets of two or more items, with the least item (first) and the greatest (last) beside each.

    Further columns x of the two ends are first_x and last_x.

    An item may be in dozens of buckets, which Spark's size estimates do not
    count. So the ends are never broadcast: they could fill the driver.
    """
    more = [name for name in members.columns if name not in ("bucket", "item")]
    theirs = [by(x, "item").alias(f"{end}_{x}") for end, by in (("first", F.min_by), ("last", F.max_by)) for x in more]
    ends = members.groupBy("bucket").agg(F.min("item").alias("first"), F.max("item").alias("last"), *theirs).filter("first < last")
    return members.join(ends.hint("merge"), "bucket")


def _crossing(placed: DataFrame, more: list[str]) -> DataFrame:
    """The pairs of items of different groups in one bucket, with their further columns."""
    a, b = (placed.select("bucket", F.col("item").alias(n), F.col("root").alias(f"{n}_root"), *[F.col(x).alias(f"{n}_{x}") for x in more]) for n in ("a", "b"))
    return a.join(b, "bucket").filter("a_root < b_root").select("a", "b", *[f"{n}_{x}" for n in ("a", "b") for x in more]).distinct()
