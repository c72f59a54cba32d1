"""Copy warehouse tables into an external SQL database over JDBC.

Rows go in pages of ``batch_size`` (1,000 by default) per insert statement.
Spark commits each partition separately, so a table is first written to a
staging table named ``<table>_staging`` and the caller's database swaps it in;
a failed copy leaves the live table untouched. ``max_connections`` bounds how
many partitions write at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

PAGE_SIZE = 1000


def export_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = PAGE_SIZE,
    max_connections: int = 8,
) -> str:
    """Write ``df`` to ``<table>_staging`` and return the staging table's name."""
    staging = f"{table}_staging"
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=dict(properties))
    )
    return staging


def export_tables(
    tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], batch_size: int = PAGE_SIZE
) -> dict[str, str]:
    """Export each table in order; returns table name to staging table name."""
    return {name: export_table(df, url, name, properties, batch_size) for name, df in tables.items()}
