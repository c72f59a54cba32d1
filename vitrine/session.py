"""Session settings the library relies on.

All timestamps in the warehouse are zone-less UTC values, so text with an offset
is converted through the session time zone, which must be UTC.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the settings every query needs (UTC time zone, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``; a job never falls back to a
    machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; vitrine writes its tables under the "
            "shared folder that setting names"
        )
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/vitrine/{purpose}/{uuid.uuid4().hex}"


def write_once(table: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that several readers do not each build it again.

    `options` are those of Spark's Parquet writer.
    """
    path = scratch_dir(table.sparkSession, purpose)
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def ship_with_tasks(module_name: str) -> None:
    """Send the named module's functions to Python workers by value.

    Functions run inside tasks (grouped pandas maps, stateful functions, data
    source readers) are then usable on executors that do not have this
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
