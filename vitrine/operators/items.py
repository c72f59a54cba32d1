"""Nested item lists to one row per item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_items(df: DataFrame, keep: Sequence[str], fields: Sequence[str], items: str = "items") -> DataFrame:
    """One row per element of ``items`` with its 1-based ``line_no``.

    An empty or null list keeps its parent as one row whose ``line_no`` and
    item fields are null, so no sale or transfer disappears. Header columns in
    ``keep`` travel with each item, so no join back to the header is needed.
    """
    exploded = df.select(*keep, F.posexplode_outer(items).alias("_pos", "_item"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[F.col("_item").getField(f).alias(f) for f in fields],
    )
