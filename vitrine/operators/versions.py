"""Choosing one row per key: keep-last, current version, latest per key.

All of these are ``row_number``/``rank`` over a key window filtered to the top
row, which Spark plans with a partial per-partition limit before the shuffle
(``WindowGroupLimit``), so only candidate rows cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_top(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ties: bool = False) -> DataFrame:
    """Rows that come first per key under ``order``.

    With ``ties=True`` every row tied for first survives (``rank``); otherwise
    exactly one row per key does (``row_number``). Null keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("_top", fn.over(w)).where(F.col("_top") == 1).drop("_top")


def keep_last(df: DataFrame, keys: Sequence[str], position: str = "_row_pos") -> DataFrame:
    """The row with the greatest landing position per key (later rows win)."""
    return keep_top(df, keys, [F.col(position).desc()])


def content_hash(df: DataFrame):
    """A hash of every column: a deterministic last tiebreaker between different rows."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def current_version(df: DataFrame, key: str = "id", order: Sequence[str] = ("_ingested_at",)) -> DataFrame:
    """A record's current version: its row with the greatest ``order`` values.

    Different rows tied on ``order`` are told apart by a hash of their
    content, so a recomputed task (after a lost executor) picks the same row.
    """
    return keep_top(df, [key], [*[F.col(c).desc() for c in order], content_hash(df).desc()])


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """One product_catalog row per product id: the one landed last."""
    return keep_last(catalog, ["id"])
