"""Column layouts shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
RECORD_KEY = ["topic", "partition", "offset"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The app-start event: field names and SQL types in the producer's order.
EVENT_FIELDS = [
    ("mid_id", "string"),
    ("user_id", "int"),
    ("version_code", "string"),
    ("version_name", "string"),
    ("lang", "string"),
    ("source", "string"),
    ("os", "string"),
    ("area", "string"),
    ("model", "string"),
    ("brand", "string"),
    ("sdk_version", "string"),
    ("gmail", "string"),
    ("height_width", "string"),
    ("app_time", "bigint"),
    ("network", "string"),
    ("lng", "float"),
    ("lat", "float"),
]
EVENT_FIELD_NAMES = [name for name, _ in EVENT_FIELDS]

# The relational sink the event loads append to.
SINK_SCHEMA = T.StructType(
    [
        T.StructField("mid_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_time_test", T.TimestampType()),
    ]
)

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]
LOADED_FAMILY = "cf"
