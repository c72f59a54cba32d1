"""API response bodies: shape validation and records.

A body is checked on its own after trimming outer white space. It is landed when it
is a non-empty list of objects (``records``), an object whose ``data`` key
holds such a list (``envelope``), or an object of equally long, non-empty
column lists (``columns``). Parsing uses Spark's VARIANT type, so bodies are
read once, in the JVM, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.raw import RawTables

VALID_SHAPES = ("records", "envelope", "columns")

# Variant schema names of JSON integers that fit a 64-bit id.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _all_objects(arr: str) -> Column:
    return F.expr(f"forall({arr}, x -> x IS NOT NULL AND schema_of_variant(x) LIKE 'OBJECT<%')")


def with_shape(payloads: DataFrame) -> DataFrame:
    """Add ``shape``, ``is_valid``, ``record_count``, ``reason`` and the parsed record list ``_records``.

    ``_records`` is an array of JSON object texts for valid bodies.
    """
    # The parser stops after the first JSON value. Inside brackets and inside an object, text after it is an error.
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"value":'), "body", F.lit("}"))).isNotNull()
    p = payloads.withColumn("_v", F.when(alone, F.try_parse_json(F.trim("body"))))
    p = p.withColumn("_schema", F.schema_of_variant("_v"))
    p = p.withColumns(
        {
            "_arr": F.expr("try_variant_get(_v, '$', 'array<variant>')"),
            "_data": F.expr("try_variant_get(_v, '$.data', 'array<variant>')"),
            "_cols": F.expr("try_variant_get(_v, '$', 'map<string, array<variant>>')"),
        }
    )
    p = p.withColumn("_lens", F.expr("array_distinct(transform(map_values(_cols), a -> size(a)))"))
    is_array = F.col("_schema").startswith("ARRAY<")
    is_object = F.col("_schema").startswith("OBJECT<")
    columns_ok = (
        (F.size(F.map_keys("_cols")) > 0)
        & F.expr("forall(map_values(_cols), a -> a IS NOT NULL)")
        & (F.size("_lens") == 1)
        & (F.col("_lens")[0] >= 1)
    )
    shape = (
        F.when(F.col("body").isNull(), "null")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(is_array & (F.size("_arr") == 0), "empty")
        .when(is_array & _all_objects("_arr"), "records")
        .when(is_array, "other")
        .when(is_object & F.col("_data").isNotNull() & (F.size("_data") == 0), "empty")
        .when(is_object & F.col("_data").isNotNull() & _all_objects("_data"), "envelope")
        .when(is_object & (F.col("_schema") == "OBJECT<>"), "empty")
        .when(is_object & F.coalesce(columns_ok, F.lit(False)), "columns")
        .otherwise("other")
    )
    p = p.withColumn("shape", shape)
    valid = F.col("shape").isin(*VALID_SHAPES)
    count = (
        F.when(F.col("shape") == "records", F.size("_arr"))
        .when(F.col("shape") == "envelope", F.size("_data"))
        .when(F.col("shape") == "columns", F.col("_lens")[0])
        .otherwise(0)
    )
    records = (
        F.when(F.col("shape") == "records", F.expr("transform(_arr, x -> to_json(x))"))
        .when(F.col("shape") == "envelope", F.expr("transform(_data, x -> to_json(x))"))
        .when(
            F.col("shape") == "columns",
            F.expr(
                "transform(sequence(0, _lens[0] - 1), i -> "
                "to_json(map_from_arrays(map_keys(_cols), transform(map_values(_cols), a -> get(a, i)))))"
            ),
        )
    )
    return p.withColumns(
        {
            "is_valid": valid,
            "record_count": count.cast("int"),
            "reason": F.when(~valid, F.col("shape")),
            "_records": records,
        }
    ).drop("_v", "_schema", "_arr", "_data", "_cols", "_lens")


def build_payload_validation(payloads: DataFrame) -> DataFrame:
    return with_shape(payloads).select("payload_id", "entity", "shape", "is_valid", "record_count", "reason")


def record_id(record_json: str) -> Column:
    """The ``id`` of the JSON object text in column ``record_json`` when it is a JSON integer, else null."""
    idv = F.expr(f"variant_get(parse_json({record_json}), '$.id')")
    as_long = F.expr(f"try_variant_get(parse_json({record_json}), '$.id', 'bigint')")
    return F.when(F.schema_of_variant(idv).isin(*INTEGER_TYPES), as_long)


def build_payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record of every valid body, with its 1-based position and integer id."""
    shaped = with_shape(payloads).where("is_valid")
    recs = shaped.select("payload_id", "entity", "run_at", F.posexplode("_records").alias("_pos", "_rj"))
    return recs.select(
        "payload_id", "entity", "run_at", (F.col("_pos") + 1).cast("int").alias("record_pos"),
        record_id("_rj").alias("record_id"), F.col("_rj").alias("record_json"),
    )


def payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_payload_validation(RawTables(spark, base_dir).api_payloads)


def payload_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_payload_records(RawTables(spark, base_dir).api_payloads)
