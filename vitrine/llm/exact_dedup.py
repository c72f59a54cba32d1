"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.staging import documents, stage, text_key, text_or_empty
from vitrine.session import path_exists, scratch_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """A stored table of the digests seen so far, bucketed and sorted by digest.

    It lives in `path`, so a later session that names the same path goes on
    with the same digests. `buckets` is fixed when the index is made and kept
    beside it; choose it so that one bucket of the expected total fits a task.
    By default it is the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        layout = f"{path.rstrip('/')}-layout"
        if path_exists(spark, layout):
            buckets = spark.read.schema("buckets int").parquet(layout).first().buckets
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(layout)
        self.buckets = buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def digests(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        """Add (digest, keep_id, batch) rows that the index lacks.

        Rows are dealt by digest first, so a task writes few bucket files. An
        append that is repeated after a stop adds nothing twice, because the
        caller drops known digests before it.
        """
        rows = fresh.select("digest", "keep_id", "batch").repartition(self.buckets, "digest")
        rows.write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Which documents of a batch are new, by text without its white space.

    Of equal texts in the batch the longest original stays, then the smallest
    doc_id (null ids last); a text that the index held before has no row that
    stays. Every input row gives one row: doc_id, keep_id (the document that
    stands for the text), group_size (rows of this batch with the text), kept,
    text_sha256, text_key. A null text counts as empty; of exactly repeated
    rows one is kept. Other columns are ignored. A batch that is repeated under
    the same name, because a job stopped after its digests were stored, gets
    the result it would have had.
    """
    batch = batch or uuid.uuid4().hex
    text = text_or_empty()
    rows = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
        F.length(text).alias("n_chars"), text_key().alias("text_key"),
    ), "digests")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    texts = stage(rows.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("group_size")).select(
        "digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")), "texts")
    before = index.digests().select("digest", "batch").hint("merge")
    fresh = stage(texts.join(before, "digest", "left").filter(F.col("batch").isNull() | (F.col("batch") == batch)), "fresh-texts")
    index.append(fresh.filter("batch is null").withColumn("batch", F.lit(batch)))
    known = index.digests().drop("batch").hint("merge")
    verdicts = stage(
        texts.drop("keep_id").join(known, "digest").join(fresh.select("digest", F.lit(True).alias("fresh")), "digest", "left"), "verdicts")
    return rows.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("fresh").isNotNull() & (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"), "text_key",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text, from an empty index."""
    docs = documents(spark, folder)
    return deduplicate(docs, DigestIndex(spark, scratch_dir(spark, "llm/digest-index")))
