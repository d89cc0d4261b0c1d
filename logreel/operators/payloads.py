"""Which fields JSON payloads really carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.functions.json_decode import json_type, payload_fields
from logreel.schemas import RECORD_KEY
from logreel.sources.archive import distinct_records

JSON_TYPES = ["string", "number", "boolean", "null", "object", "array"]


def field_profile(log: DataFrame, declared: list[str]) -> DataFrame:
    """Per topic and key: in how many records it stands, with which JSON types, and since when.

    Returns ``topic, field, declared, records``, a count per type (``strings``,
    ``numbers`` ...), ``first_seen`` and ``last_seen``.  Only a payload's own keys
    count.  Payloads that are not one JSON object are left out, and so are archive
    copies.

    Few payloads differ in their keys and types, so records are counted per such
    shape first, and only shapes are taken apart.
    """
    fields = F.transform(payload_fields(F.col("value")), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("type")))
    records = distinct_records(log.select(*RECORD_KEY, "timestamp", F.sort_array(fields).alias("shape")))
    seen = [F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")]
    shapes = records.groupBy("topic", "shape").agg(F.count("*").alias("n"), *seen)
    counts = [F.coalesce(F.sum(F.when(F.col("type") == t, F.col("n"))), F.lit(0)).alias(f"{t}s") for t in JSON_TYPES]
    # A plain inline would have shapes without fields filtered out before the distinct, where each payload is then parsed again.
    taken_apart = shapes.select("topic", "n", "first_seen", "last_seen", F.inline_outer("shape")).where("field IS NOT NULL")
    profile = taken_apart.groupBy("topic", "field").agg(
        F.sum("n").alias("records"), *counts, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return profile.withColumn("declared", F.col("field").isin(declared)).select(
        "topic", "field", "declared", "records", *[f"{t}s" for t in JSON_TYPES], "first_seen", "last_seen"
    )
