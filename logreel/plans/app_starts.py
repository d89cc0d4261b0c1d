"""Events of both app-start topics together, and what they tell about devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.functions.json_decode import EPOCH_EVENTS, ISO_DECLARED_EVENTS
from logreel.operators.devices import last_known
from logreel.plans import etl
from logreel.schemas import EVENT_FIELD_NAMES, RECORD_KEY

START_TOPIC = "app_start"
ISO_TOPIC = "app_start_v2"
PROFILE_FIELDS = [n for n in EVENT_FIELD_NAMES if n not in ("mid_id", "gmail", "app_time", "lng", "lat")]


def app_starts(log: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """Some fields of the events of both app-start topics, behind the record's columns in ``keep``; copies are still in."""
    layouts = {START_TOPIC: EPOCH_EVENTS, ISO_TOPIC: ISO_DECLARED_EVENTS}
    epoch, iso = (etl.accepted(etl.decode_events(log.where(F.col("topic") == t), layout, keep)).select(*keep, *fields) for t, layout in layouts.items())
    return epoch.unionByName(iso)


def known_fields(log: DataFrame) -> DataFrame:
    """What app-start records of a log tell about their devices, ready to be combined with other records."""
    events = app_starts(log, ["mid_id", *PROFILE_FIELDS, "lng", "lat"], [*RECORD_KEY, "timestamp"])
    placed = events.withColumn("place", F.when(F.col("lng").isNotNull() & F.col("lat").isNotNull(), F.struct("lng", "lat")))
    return last_known(placed, [*PROFILE_FIELDS, "place"], RECORD_KEY)
