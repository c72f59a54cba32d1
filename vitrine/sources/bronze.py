"""Bronze layer: landed API records as snapshots, one per (entity, nightly run).

Records are stored as JSON object text with their payload, position and id,
plus the two audit columns ``_ingestion_timestamp`` and ``_entity_name``, in a
Parquet dataset partitioned by ``entity`` and ``snapshot_id``. A snapshot id is
the run time as sortable text with microseconds, so snapshots of one entity
sort in run order and readers prune to the newest partition. Landing a run
again overwrites only its own partitions (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import replace_partitions
from vitrine.session import scratch_dir, use_utc
from vitrine.sources.payloads import build_payload_records, with_shape
from vitrine.sources.raw import RawTables

SNAPSHOT_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
AUDIT_COLUMNS = ["_ingestion_timestamp", "_entity_name"]
DEFAULT_KEEP = 5


def snapshot_id(run_at) -> F.Column:
    """Sortable text id of a snapshot from its run time."""
    c = F.col(run_at) if isinstance(run_at, str) else run_at
    return F.date_format(c, SNAPSHOT_FORMAT)


def landing_rows(payloads: DataFrame) -> DataFrame:
    """The records to land: every record of every valid body, with audit columns."""
    recs = build_payload_records(payloads)
    return recs.select(
        "payload_id", "record_pos", "record_id", "record_json",
        F.col("run_at").alias("_ingestion_timestamp"), F.col("entity").alias("_entity_name"),
        F.col("entity"), snapshot_id("run_at").alias("snapshot_id"),
    )


def write_snapshots(rows: DataFrame, bronze_root: str) -> None:
    """Write landed records; each (entity, snapshot) partition is replaced as a whole."""
    use_utc(rows.sparkSession)
    replace_partitions(rows, bronze_root, "entity", "snapshot_id")


BRONZE_SCHEMA = (
    "payload_id bigint, record_pos int, record_id bigint, record_json string, "
    "_ingestion_timestamp timestamp_ntz, _entity_name string, entity string, snapshot_id string"
)


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The landed records; partition columns are declared so ids stay text."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_root)


def snapshot_report(payloads: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per landed snapshot: payloads landed, records landed, payloads rejected."""
    status = with_shape(payloads).groupBy("entity", "run_at").agg(
        F.count(F.when(F.col("is_valid"), 1)).cast("int").alias("payloads"),
        F.count(F.when(~F.col("is_valid"), 1)).cast("int").alias("rejected"),
    )
    records = landed.groupBy(F.col("_entity_name").alias("entity"), F.col("_ingestion_timestamp").alias("run_at")).agg(
        F.count(F.lit(1)).alias("records"), F.first("snapshot_id").alias("snapshot_id")
    )
    return records.join(status, ["entity", "run_at"]).select(
        "entity", "run_at", "snapshot_id", "payloads", "records", "rejected"
    )


def land(payloads: DataFrame, bronze_root: str) -> DataFrame:
    """Land every run of ``payloads`` and report each snapshot from what was written."""
    write_snapshots(landing_rows(payloads), bronze_root)
    return snapshot_report(payloads, read_bronze(payloads.sparkSession, bronze_root))


def first_good_replies(replies: DataFrame, tries: int = 3) -> DataFrame:
    """What came of each endpoint of each run: attempts made, the reply that ended them, and its status.

    Attempts are made in turn, up to ``tries``, until one gives a JSON body
    without an HTTP error; one that has no reply failed. ``status`` is
    'failed' if none did, 'landed' if the body holds records, else 'rejected'.
    Of several replies to one attempt the one with the least ``payload_id`` counts.
    """
    shaped = with_shape(replies)
    good = F.coalesce(F.col("http_status") < 400, F.lit(False)) & ~F.col("shape").isin("null", "invalid_json")
    one = shaped.groupBy("run_at", "entity", "attempt").agg(
        F.min_by(F.struct("payload_id", "is_valid", good.alias("good")), "payload_id").alias("reply"))
    ended = F.col("reply.good") & F.col("attempt").between(1, tries)
    first = one.groupBy("run_at", "entity").agg(
        F.min(F.when(ended, F.struct("attempt", "reply.payload_id", "reply.is_valid"))).alias("end"))
    return first.select(
        "run_at", "entity", F.coalesce("end.attempt", F.lit(tries)).cast("int").alias("attempts"),
        F.when(F.col("end").isNull(), "failed").when(F.col("end.is_valid"), "landed").otherwise("rejected").alias("status"),
        F.col("end.payload_id").alias("payload_id"),
    )


def land_replies(replies: DataFrame, bronze_root: str) -> DataFrame:
    """Land the reply that each endpoint's attempts ended with, and report attempts, status and records.

    Failed and rejected endpoints write nothing and stop no other. Landing a
    run again replaces its snapshots.
    """
    spark = replies.sparkSession
    outcomes = first_good_replies(replies)
    chosen = outcomes.where("status = 'landed'").select("payload_id")
    write_snapshots(landing_rows(replies.join(chosen, "payload_id", "left_semi")), bronze_root)
    records = read_bronze(spark, bronze_root).groupBy(F.col("_entity_name").alias("entity"), F.col("_ingestion_timestamp").alias("run_at")).agg(
        F.count(F.lit(1)).alias("records"))
    landed = F.when(F.col("status") == "landed", F.col("records"))
    return outcomes.join(records, ["run_at", "entity"], "left").select(
        "run_at", "entity", "attempts", "status", F.coalesce(landed, F.lit(0)).alias("records"))


def build_landing_alerts(payloads: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs whose payloads did not all land, and fields that came or went since the entity's snapshot before.

    Each alert has sorted ``details``: the reasons of rejection, or field names.
    """
    calls = with_shape(payloads).groupBy("entity", "run_at").agg(
        F.max("is_valid").alias("has_snapshot"), F.array_sort(F.collect_set("reason")).alias("details"))
    trouble = calls.select("entity", "run_at", F.when(F.col("has_snapshot"), "partly_rejected").otherwise("not_landed").alias("alert"), "details")
    # Field names are few, so sets of them are small however many records a snapshot has.
    fields = landed.select(
        F.col("_entity_name").alias("entity"), F.col("_ingestion_timestamp").alias("run_at"), F.explode_outer(F.json_object_keys("record_json")).alias("field"),
    ).groupBy("entity", "run_at").agg(F.collect_set("field").alias("fields"))
    before = fields.withColumn("before", F.lag("fields").over(Window.partitionBy("entity").orderBy("run_at")))
    changes = before.select("entity", "run_at", F.explode(F.array(
        F.struct(F.lit("fields_gone").alias("alert"), F.array_sort(F.array_except("before", "fields")).alias("details")),
        F.struct(F.lit("fields_new").alias("alert"), F.array_sort(F.array_except("fields", "before")).alias("details")),
    )).alias("change")).select("entity", "run_at", "change.*")
    return trouble.union(changes).where(F.size("details") > 0)


def latest_snapshots(landed: DataFrame) -> DataFrame:
    """Only each entity's newest snapshot.

    The newest ids form a small table (one row per entity); joining on the
    partition columns lets Spark prune the other snapshots' files at run time.
    """
    newest = landed.groupBy("entity").agg(F.max("snapshot_id").alias("snapshot_id"))
    return landed.join(F.broadcast(newest), ["entity", "snapshot_id"])


def build_snapshot_catalog(landed: DataFrame) -> DataFrame:
    snaps = landed.groupBy(
        F.col("_entity_name").alias("entity"), F.col("_ingestion_timestamp").alias("run_at"), "snapshot_id"
    ).agg(F.count(F.lit(1)).alias("records"))
    # One row per snapshot of an entity: a window over its snapshots.
    w = Window.partitionBy("entity").orderBy(F.col("snapshot_id").desc())
    return snaps.select(
        "entity", "run_at", F.row_number().over(w).cast("int").alias("snapshot_rank"), "records",
        F.count(F.lit(1)).over(Window.partitionBy("entity")).cast("int").alias("snapshot_count"),
    )


def build_bronze_statistics(landed: DataFrame) -> DataFrame:
    """Per entity's newest snapshot: rows, field names (audit columns included), last run, stored text bytes."""
    latest = latest_snapshots(landed)
    keys = latest.select("entity", F.explode(F.json_object_keys("record_json")).alias("k")).distinct()
    names = keys.groupBy("entity").agg(F.collect_list("k").alias("_keys"))
    stats = latest.groupBy("entity").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("_ingestion_timestamp").alias("last_ingestion"),
        F.sum(F.octet_length("record_json")).cast("long").alias("stored_bytes"),
    )
    audit = F.array(*[F.lit(c) for c in AUDIT_COLUMNS])
    j = stats.join(names, "entity", "left").withColumn(
        "column_names", F.array_sort(F.array_distinct(F.concat(F.coalesce("_keys", F.array().cast("array<string>")), audit)))
    )
    return j.select(
        "entity", "row_count", F.size("column_names").cast("int").alias("column_count"), "column_names",
        "last_ingestion", "stored_bytes", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))).cast("int").alias("entity_count"),
    )


def expired_snapshots(landed: DataFrame, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Every snapshot with its rank per entity (1 = newest) and whether it is kept."""
    snaps = landed.select("entity", "snapshot_id", F.col("_ingestion_timestamp").alias("run_at")).distinct()
    w = Window.partitionBy("entity").orderBy(F.col("snapshot_id").desc())
    return snaps.withColumn("_rank", F.row_number().over(w)).withColumn("kept", F.col("_rank") <= keep)


def retention_report(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("entity").agg(
        F.count(F.when(F.col("kept"), 1)).cast("int").alias("kept"),
        F.count(F.when(~F.col("kept"), 1)).cast("int").alias("removed"),
        F.min(F.when(F.col("kept"), F.col("run_at"))).alias("oldest_kept"),
    )


def delete_partitions(spark: SparkSession, bronze_root: str, expired: list[tuple[str, str]]) -> None:
    """Delete the given (entity, snapshot_id) partition folders through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for entity, sid in expired:
        path = jvm.org.apache.hadoop.fs.Path(f"{bronze_root}/entity={entity}/snapshot_id={sid}")
        path.getFileSystem(conf).delete(path, True)


def retain_latest(spark: SparkSession, bronze_root: str, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Keep the newest ``keep`` snapshots per entity and delete the rest; report per entity.

    Only the list of expired partition names (one short row per snapshot)
    reaches the Spark driver; the data itself is never read.
    """
    snaps = expired_snapshots(read_bronze(spark, bronze_root), keep).cache()
    report = retention_report(snaps).collect()
    expired = [(r["entity"], r["snapshot_id"]) for r in snaps.where(~F.col("kept")).select("entity", "snapshot_id").collect()]
    snaps.unpersist()
    delete_partitions(spark, bronze_root, expired)
    schema = "entity string, kept int, removed int, oldest_kept timestamp_ntz"
    return spark.createDataFrame([tuple(r) for r in report], schema)


# ----------------------------------------------------------------------------
# Runners: each lands into a fresh folder under the shared checkpoint folder.
# ----------------------------------------------------------------------------

def _landed(spark: SparkSession, base_dir: str, purpose: str) -> tuple[DataFrame, str]:
    raw = RawTables(spark, base_dir)
    root = scratch_dir(spark, purpose)
    write_snapshots(landing_rows(raw.api_payloads), root)
    return raw.api_payloads, root


def bronze_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads, root = _landed(spark, base_dir, "bronze")
    return snapshot_report(payloads, read_bronze(spark, root))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    _, root = _landed(spark, base_dir, "bronze")
    latest = latest_snapshots(read_bronze(spark, root))
    return latest.select(
        F.col("_entity_name").alias("entity"), F.col("_ingestion_timestamp").alias("run_at"), "payload_id",
        "record_pos", "record_id",
    )


def snapshot_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    _, root = _landed(spark, base_dir, "bronze")
    return build_snapshot_catalog(read_bronze(spark, root))


def bronze_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    _, root = _landed(spark, base_dir, "bronze")
    return build_bronze_statistics(read_bronze(spark, root))


def extract_and_land(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the replies of every run's calls, each endpoint tried up to three times."""
    return land_replies(RawTables(spark, base_dir).api_payloads, scratch_dir(spark, "bronze"))


def landing_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads, root = _landed(spark, base_dir, "bronze")
    return build_landing_alerts(payloads, read_bronze(spark, root))


def retain_latest_snapshots(spark: SparkSession, base_dir: str, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Land all runs into a new folder, then keep the newest ``keep`` snapshots per entity there."""
    _, root = _landed(spark, base_dir, "bronze")
    return retain_latest(spark, root, keep)


# ----------------------------------------------------------------------------
# Raw export: each valid payload as its own Parquet dataset, no audit columns
# ----------------------------------------------------------------------------

def export_payloads(payloads: DataFrame, export_root: str) -> DataFrame:
    """Write each valid payload's records under ``export_root/<entity>/payload_id=<id>``.

    Records keep the fields of their own payload as columns: a payload's schema
    is merged over its records by ``schema_of_variant_agg``. Payloads of an
    entity with the same schema are written together, each in its own
    partition folder; only the distinct schemas reach the Spark driver. Returns one row per payload with where it went.
    """
    spark = payloads.sparkSession
    records = cached = build_payload_records(payloads).select("payload_id", "entity", "record_pos", "record_json").cache()
    schemas = records.groupBy("entity", "payload_id").agg(F.expr("schema_of_variant_agg(parse_json(record_json))").alias("_schema"))
    records = records.join(schemas, ["entity", "payload_id"])
    for row in schemas.select("entity", "_schema").distinct().collect():
        ddl = row["_schema"].replace("OBJECT<", "STRUCT<")
        rows = records.where((F.col("entity") == row["entity"]) & (F.col("_schema") == row["_schema"])).select(
            "payload_id", F.from_json("record_json", ddl).alias("r")
        ).select("payload_id", "r.*")
        replace_partitions(rows, f"{export_root}/{row['entity']}", "payload_id")
    cached.unpersist()
    shaped = with_shape(payloads)
    path = F.concat(F.lit(f"{export_root}/"), F.col("entity"), F.lit("/payload_id="), F.col("payload_id").cast("string"))
    return shaped.select(
        "payload_id", F.col("is_valid").alias("written"),
        F.when(F.col("is_valid"), F.col("record_count")).otherwise(0).cast("int").alias("record_count"),
        F.when(F.col("is_valid"), path).alias("path"),
    )


def raw_payload_export(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "raw-export")
    return export_payloads(RawTables(spark, base_dir).api_payloads, root)
