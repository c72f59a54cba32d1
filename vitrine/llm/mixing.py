"""Mixing text sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import documents, stage, text_key, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 256


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """How many words each source gives: the columns of `sources` and target.

    `sources` has source, source_size and weight. Together they give `share`
    times all words, dealt by weight. A source stops at `most` times its own
    words, and what it cannot take is dealt again by weight. The sources that
    stop are the first ones by words per weight, so running totals over one
    row per source find the level at which the rest share.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before, throughout = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    room = F.col("source_size") * most
    spent = F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - spent) / weight_left
    shares = sources.withColumn("weight", F.col("weight").cast("double")).withColumn("level", level)
    first = F.first(F.when(room > F.col("weight") * F.col("level"), F.col("level")), ignorenulls=True).over(throughout)
    return shares.withColumn("target", F.least(room, F.coalesce(F.col("weight") * first, room))).drop("level")


def _settle(items: Column, seed: int) -> Column:
    """Pair the fractional items of a group until one is left.

    The running item and the next one hold `part` of their `size` words. A
    random transfer of words between them makes one of the two whole (part 0
    or 1) and leaves the sum of words and each item's expected part as they
    were. Rows taken whole gather in `taken`; the last item stays fractional.
    """
    def step(state: Column, item: Column) -> Column:
        held = state["held"]
        up = F.least(held["size"] * (1 - held["part"]), item["size"] * item["part"])
        down = F.least(held["size"] * held["part"], item["size"] * (1 - item["part"]))
        draw = F.pmod(F.xxhash64(held["row"], item["row"], F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
        # The direction is kept apart from the amount, which is 0 if the running item is whole already.
        rises = draw * (up + down) < down
        gain = F.when(rises, up).otherwise(-down)
        a, b = held["part"] + gain / held["size"], item["part"] - gain / item["size"]
        # The side whose bound gave the transfer is whole by construction; rounding errors must not reopen it.
        held_whole = F.when(rises, held["size"] * (1 - held["part"]) <= item["size"] * item["part"]).otherwise(
            held["size"] * held["part"] <= item["size"] * (1 - item["part"]))
        whole_row = F.when(held_whole, held["row"]).otherwise(item["row"])
        whole_full = F.when(held_whole, rises).otherwise(~rises)
        left = F.when(held_whole, F.struct(item["size"].alias("size"), item["row"].alias("row"), b.alias("part"))).otherwise(
            F.struct(held["size"].alias("size"), held["row"].alias("row"), a.alias("part")))
        return F.struct(left.alias("held"), F.when(whole_full, F.concat(state["taken"], F.array(whole_row))).otherwise(state["taken"]).alias("taken"))

    start = F.struct(items[0].alias("held"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)


def mix(docs: DataFrame, weights, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How many copies of each document bring every source to its target words.

    `weights(sources)` adds the column weight to a table of source and
    source_size. A document's expected copies are its source's target over the
    source's words. The whole part is taken as it is; the fractional parts are
    rounded by pairing (see `_settle`) in groups of about 256, and what is left
    of the groups is paired again, up a tree. So a source misses its target by
    less than one document, however large the source is, and no task holds
    more than one group. Groups hold documents of like size and the last pairs
    go from large to small, which keeps that one document small.

    Returns for every input row: doc_id, text_key, size (words), source_size,
    target, copies, taken (size x copies). A null source is a source; documents
    without words are never copied. The same rows and seed give the same mix.
    """
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
        F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    # Rows are named by what they hold, so the mix does not depend on how the table is stored.
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("source"))
    rows = stage(rows.withColumn("row", F.xxhash64("doc_id", "text_key", copy)), "sizes")
    sources = stage(targets(weights(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), share, most), "targets")
    rated = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "rate", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rated = stage(rated.withColumn("whole", F.floor("rate")).withColumn("part", F.col("rate") - F.col("whole")).drop("_source"), "rates")
    magnitude = F.floor(F.log2("size"))
    open_ = rated.filter("part > 0").withColumn("magnitude", magnitude)
    counts = open_.groupBy("source", "magnitude").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    widest = counts.agg(F.max("groups")).first()[0] or 1
    sized = counts.select(F.col("source").alias("_source"), F.col("magnitude").alias("_magnitude"), "groups")
    # Exact copies have distinct rows, so one hot text or id is spread like any other.
    level = open_.join(sized, F.col("source").eqNullSafe(F.col("_source")) & (F.col("magnitude") == F.col("_magnitude"))).select(
        "source", "magnitude", F.pmod(F.xxhash64("row", F.lit(seed)), "groups").alias("part_of"),
        F.struct(F.col("size").cast("double").alias("size"), "row", "part").alias("item"))
    taken = []
    while True:
        done = widest < 1
        keys = ["source"] if done else ["source", "magnitude", "part_of"]
        # A source has at most 64 magnitudes, so the last pairing is as small as the others.
        settled = stage(level.groupBy(*keys).agg(_settle(F.sort_array(F.collect_list("item"), asc=False), seed).alias("state")), "settled")
        taken.append(settled.select(F.explode("state.taken").alias("row")))
        if done:
            last = settled.select("state.held.*")
            taken.append(last.filter("part >= 0.5").select("row"))
            break
        level = settled.select("source", "magnitude", F.floor(F.col("part_of") / GROUP).alias("part_of"), F.col("state.held").alias("item"))
        widest = 0 if widest == 1 else -(-widest // GROUP)
    extra = taken[0]
    for more in taken[1:]:
        extra = extra.union(more)
    copies = (F.col("whole") + F.col("extra").isNotNull().cast("long")).cast("long")
    return rated.join(extra.distinct().withColumn("extra", F.lit(1)), "row", "left").select(
        "doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeating_weights(*weights: float):
    """Weights dealt to the sources in code-point order, null last, again and again."""
    def add(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        return sources.withColumn("weight", F.array(*map(F.lit, weights))[(place % len(weights)).cast("int")])
    return add


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to 1.5 times their words, sources weighing 5, 2, 1 in turn."""
    return mix(documents(spark, folder), repeating_weights(5.0, 2.0, 1.0)).drop("text_key")
