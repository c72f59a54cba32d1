"""Readers for the raw landing tables (one Parquet dataset per entity)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import use_utc
from vitrine.sources.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the landing tables under one folder.

    ``RawTables(spark, path).checkouts`` is a DataFrame over
    ``path/checkouts.parquet``; nothing is read until a plan runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = use_utc(spark)
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.base_dir, name)
        raise AttributeError(name)
