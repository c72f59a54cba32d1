"""Fetching the store API's entity endpoints as a Spark data source.

``StoreApiDataSource`` is a Python data source with one input partition per
endpoint, so fetches run on executors in parallel and one failing endpoint
does not stop the others. Each endpoint is tried up to ``retries`` times; the
source yields one row per endpoint with the body of the first successful
attempt (or null), the number of attempts made, and the last error. Any URL
scheme that ``urllib`` opens works; ``file://`` serves tests and offline runs.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from vitrine.session import ship_with_tasks

# The entity endpoints of the store API, in the order the nightly run calls them.
ENTITIES = [
    "customers", "products", "stores", "sales", "stock", "movements",
    "carriers", "suppliers", "categories", "receipts", "transfers",
]

FETCH_SCHEMA = "entity string, url string, payload string, attempts int, http_status int, error string, fetched_at timestamp_ntz"


class EndpointPartition(InputPartition):
    def __init__(self, entity: str, url: str):
        super().__init__(entity)
        self.entity = entity
        self.url = url


class StoreApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options["base_url"].rstrip("/")
        self.entities = json.loads(options.get("entities", json.dumps(ENTITIES)))
        self.retries = int(options.get("retries", "3"))
        self.timeout = float(options.get("timeout", "30"))
        self.suffix = options.get("suffix", "")

    def partitions(self):
        return [EndpointPartition(e, f"{self.base_url}/{e}{self.suffix}") for e in self.entities]

    def read(self, partition):
        import datetime as dt
        import urllib.error
        import urllib.request

        error = None
        status = None
        for attempt in range(1, self.retries + 1):
            try:
                with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
                    body = resp.read().decode("utf-8")
                    json.loads(body)  # a body cut off on its way is worth another attempt
                    status = getattr(resp, "status", None) or 200
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield (partition.entity, partition.url, body, attempt, status, None, fetched)
                return
            except urllib.error.HTTPError as exc:
                status, error = exc.code, f"HTTP {exc.code}"
            except Exception as exc:
                status, error = None, f"{type(exc).__name__}: {exc}"
            time.sleep(0)
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (partition.entity, partition.url, None, self.retries, status, error, fetched)


class StoreApiDataSource(DataSource):
    """``spark.read.format("store_api").option("base_url", ...).load()``."""

    @classmethod
    def name(cls):
        return "store_api"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return StoreApiReader(self.options)


def fetch_endpoints(spark: SparkSession, base_url: str, entities=None, retries: int = 3, suffix: str = "") -> DataFrame:
    """One row per endpoint: its body (or null after ``retries`` failed attempts), attempts and error."""
    spark.dataSource.register(StoreApiDataSource)
    reader = spark.read.format("store_api").option("base_url", base_url).option("retries", str(retries))
    reader = reader.option("suffix", suffix)
    if entities is not None:
        reader = reader.option("entities", json.dumps(list(entities)))
    return reader.load()


ship_with_tasks(__name__)
