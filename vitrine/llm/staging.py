"""Written intermediate tables and row selection shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import use_utc, write_once

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return use_utc(spark).read.parquet(f"{folder}/documents.parquet")


def stage(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    The written copy cuts the lineage: later steps read the same rows even if
    executors are lost, and nothing before the write runs again. So what the
    write shuffled is given back at once.
    """
    conf = table.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write_once(table, f"llm/{purpose}", compression="zstd")
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_rows(docs: DataFrame, decisions: DataFrame, copies: str | None = None) -> DataFrame:
    """The documents that `decisions` names, with all their own columns.

    `decisions` has the columns doc_id and text_key (see `text_key`), and may
    have a column of repeat counts named by `copies`. A document is known by
    its doc_id and text together, so null or repeated ids stay apart, and rows
    that repeat both count as one document.
    """
    taken = set(docs.columns)
    key, rank, count = (next(n for n in (f"{base}{i}" for i in range(len(taken) + 1)) if n not in taken)
                        for base in ("_text_key", "_rank", "_copies"))
    amount = F.sum(copies) if copies else F.lit(1)
    wanted = decisions.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(amount.alias(count))
    keyed = docs.withColumn(key, text_key())
    joined = keyed.join(wanted, F.col("_id").eqNullSafe(keyed["doc_id"]) & (F.col("_key") == F.col(key)))
    one = joined.withColumn(rank, F.row_number().over(Window.partitionBy("_id", "_key").orderBy("_key"))).filter(F.col(rank) == 1)
    if copies:
        one = one.withColumn(rank, F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))))
    return one.select(*docs.columns)


def text_key() -> Column:
    """A 64-bit hash that tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text_or_empty())
