"""Near-duplicate documents by SimHash fingerprints and a multi-index lookup."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.components import linked_groups
from vitrine.llm.staging import documents, stage, text_key, text_or_empty
from vitrine.session import ship_with_tasks

SEED = 42
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, length: int) -> int:
    """The 64-bit SimHash of a text's shingles of `length` words, as a signed number.

    Words are what ASCII white space separates, A-Z lower-cased. Each shingle
    counts as often as it occurs. A shorter text is one shingle; a text
    without words has fingerprint 0. Memory does not grow with the text beyond
    its words: hashes are counted a block at a time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(length, len(words))
    first, last = starts[: len(words) - span + 1], ends[span - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(first), SHINGLES_AT_ONCE):
        pairs = zip(first[k:k + SHINGLES_AT_ONCE].tolist(), last[k:k + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.int64)[0])


def simhash(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, text_key and SimHash of every document."""
    ship_with_tasks(__name__)

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, length) for x in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       hashed(text_or_empty().cast("binary")).alias("simhash"))


def probes(simhash_column: str) -> F.Column:
    """The keys under which a fingerprint is stored and looked up.

    The fingerprint has two segments of 32 bits. Of two fingerprints with at
    most 4 differing bits, some segment differs in at most 2, so the balls of
    radius 1 around both segments share a point. Each key is a point of such a
    ball, with the segment's number.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32)])
    high, low = F.shiftrightunsigned(simhash_column, 32), F.col(simhash_column).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.concat(F.transform(flips, lambda flip: high.bitwiseXOR(flip)),
                    F.transform(flips, lambda flip: low.bitwiseXOR(flip) + F.lit(1 << 32)))


def link_by_balls(placed: DataFrame) -> DataFrame:
    """Links that join all fingerprints of a table at 4 or fewer differing bits, without comparing pairs.

    Two fingerprints differ in at most 4 bits exactly if some value lies within
    2 bits of both. So each gives the values within 2 bits of it, and of all
    that share a value, each is linked to the least.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    item = F.col("item")
    ball = F.flatten(F.transform(flips, lambda one, i: F.transform(F.slice(flips, i + 1, 65), lambda two: item.bitwiseXOR(one).bitwiseXOR(two))))
    # Each row becomes thousands, so rows are dealt evenly first.
    items = placed.select("item").distinct()
    items = items.repartition(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    near = items.select("item", F.explode(ball).alias("value"))
    least = near.withColumn("least", F.min("item").over(Window.partitionBy("value")))
    return least.filter("least < item").select(F.col("least").alias("a"), F.col("item").alias("b")).distinct()


def close_groups(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Groups of distinct fingerprints (`simhash`) linked at `bits` or fewer differing bits: node and root."""
    members = fingerprints.select(F.explode(probes("simhash")).alias("bucket"), F.col("simhash").alias("item"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    return linked_groups(members, lambda pairs: pairs.filter(close), link_by_balls if bits == 4 else None)


def near_duplicates(docs: DataFrame, length: int = 4, bits: int = 4) -> DataFrame:
    """The group of near-duplicates of every document.

    Fingerprints link at `bits` or fewer differing bits (4 at most, which the
    lookup keys cover), and links chain. Returns a row for each input row:
    doc_id, text_key, simhash, component_id (the smallest doc_id reachable,
    its own included; null only if no document of the group has an id). Null
    texts count as empty, and all texts without words form one fingerprint.
    """
    if not 0 <= bits <= 4:
        raise ValueError("the lookup keys find fingerprints at up to 4 differing bits")
    hashed = stage(simhash(docs, length), "fingerprints")
    distinct = stage(hashed.groupBy("simhash").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = close_groups(distinct, bits)
    placed = distinct.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return hashed.join(placed.join(least, "root").select("simhash", "component_id"), "simhash").select(
        "doc_id", "text_key", "simhash", "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    groups = near_duplicates(documents(spark, folder), length=4, bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
