"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a table that the
next stage reads from Parquet. All but the last return the columns of docs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact_dedup, mixing, packing, quality, simhash
from vitrine.llm.staging import documents, select_rows, stage
from vitrine.session import scratch_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is 0.7 or more, by a network learnt from the labelled ones."""
    net = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.scored(F.col("text"), net) >= 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, white space aside."""
    index = exact_dedup.DigestIndex(spark, scratch_dir(spark, "llm/digest-index"))
    return select_rows(docs, exact_dedup.deduplicate(docs, index).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    groups = stage(simhash.near_duplicates(docs, length=4, bits=4), "near-duplicates")
    # Documents without an id have no group of their own to stand for, so they stay.
    return select_rows(docs, groups.filter("doc_id is null or doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks for, or not at all."""
    copies = mixing.mix(docs, mixing.repeating_weights(5.0, 2.0, 1.0)).filter("copies > 0")
    return select_rows(docs, copies, copies="copies")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1,024 ids, filled with like documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next."""
    docs = documents(spark, folder)
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
