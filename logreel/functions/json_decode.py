"""Decoding JSON payloads into typed event columns, with a reason for rejects.

A payload must be one JSON object, with only JSON white space around it.
Keys match exactly.  Undeclared keys are ignored; a missing key or JSON null
gives NULL (unless the layout requires every key).  Each declared field is
checked against its type:

* text  - a JSON string (unescaped, untrimmed) or the text of a JSON number
          or boolean; an object or array is a bad value;
* int / bigint - decimal digits with an optional minus sign, within range,
          as a JSON number or a string holding exactly that;
* float - a decimal number, as a JSON number or a string holding one;
* rfc3339 - RFC 3339 text naming an instant.

Payloads whose values are all quoted, nearly all in practice, are parsed once
with ``from_json`` into an all-text struct, and each field is then validated and
cast with built-in expressions.  Where a value is an object, an array or a
number that the parser would write differently, the payload is first rewritten
into such a quoted form.  That path runs through functions on maps, which keeps
the code generated for the common one small enough to be compiled.  A record is
rejected with the first reason that applies: ``malformed``, then
``missing field``, then ``bad value``.
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logreel.functions.rows import keep_where
from logreel.functions.time import rfc3339_to_timestamp
from logreel.schemas import EVENT_FIELDS

MALFORMED = "malformed"
MISSING_FIELD = "missing field"
BAD_VALUE = "bad value"
REASON = "reject_reason"

_INTEGER_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"-?[0-9]+(\.[0-9]+)?"
_CONTAINER_TEXT = r"^[\[{]"
#: Stands before text that the rewriting must tell from other text; no payload can contain it.
_MARK = uuid.uuid4().hex
#: What follows a string's opening quote, up to its closing one.
_REST = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
#: A bare number that ends where a value ends.
_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}\]])"
#: Stands before the text of every value that is a JSON string, and of no other.
_STRING = "s"
#: A bare number with a fraction or exponent, text or a value that begins with a bracket, or space beside a quote, which may hide these.
_UNUSUAL = r'"(?:[ \t\r\n]|:(?:[ \t\r\n]|-?[0-9]+[.eE]|"?[\[{]))'

_SQL_TYPES = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "rfc3339": T.TimestampType(),
}


@dataclass(frozen=True)
class EventLayout:
    """Declared fields of a JSON table: ``(name, kind)`` pairs in order."""

    fields: tuple[tuple[str, str], ...]
    require_all_keys: bool = False

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _SQL_TYPES[k]) for n, k in self.fields])


def _kind(sql_type: str) -> str:
    return {"string": "text", "int": "int", "bigint": "bigint", "float": "float"}[sql_type]


# app_start: 17 fields, app_time as epoch milliseconds, missing keys allowed.
EPOCH_EVENTS = EventLayout(tuple((n, _kind(t)) for n, t in EVENT_FIELDS))
# app_start_v2 as the SQL job declares it: 16 fields (no gmail), app_time as RFC 3339 text.
ISO_DECLARED_EVENTS = EventLayout(
    tuple((n, "rfc3339" if n == "app_time" else _kind(t)) for n, t in EVENT_FIELDS if n != "gmail")
)
# All 17 fields with app_time as RFC 3339 text, missing keys allowed.
ISO_EVENTS = EventLayout(tuple((n, "rfc3339" if n == "app_time" else _kind(t)) for n, t in EVENT_FIELDS))
# app_start_v2 read strictly: all 17 keys must be present, app_time as RFC 3339 text.
STRICT_ISO_EVENTS = EventLayout(ISO_EVENTS.fields, require_all_keys=True)


def _json_kind(parsed: Column, name: str) -> Column:
    """The JSON type name of one top-level field of a parsed variant, e.g. ``STRING``."""
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))


def _whole(value: Column, kind: T.DataType) -> Column:
    """``value`` parsed as the first of two elements of an array; ``kind`` is a struct or map that can hold ``_MARK``.

    Only the second element sets ``_MARK``, so text behind the value's end breaks
    the array or moves that element.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_MARK}":"1"}}]')), T.ArrayType(kind), options)


def _parse(log: DataFrame, columns: list[str], names: list[str], form: Column | None = None) -> DataFrame:
    """``columns``, with ``value`` among them, and ``_j``: the payload's fields as text, or NULL if it is not one JSON object.

    ``form`` is the payload in the form to parse, if not as it is.
    """
    both = _whole(F.col("value") if form is None else form, T.StructType([T.StructField(n, T.StringType()) for n in [*names, _MARK]]))
    whole = (F.size("_both") == 2) & (F.col("_both")[1][_MARK] == "1") & _is_object(F.col("value"))
    return log.select(*columns, both.alias("_both")).select(*columns, F.when(whole, F.col("_both")[0]).alias("_j"))


def payload_fields(value: Column) -> Column:
    """The payload's own keys with their values as written, or NULL if it is not one JSON object.

    Gives an array of ``key, value``, a repeated key once with its last value.
    Text that was a JSON string begins with ``_STRING``, all other text is that of a
    number, a boolean, an object or an array; JSON null is NULL.
    """
    tagged = F.regexp_replace(value, f'"({_REST})"', f'"{_STRING}$1"')
    tagged = F.regexp_replace(tagged, rf'"{_STRING}({_REST}"[ \t\r\n]*:)', '"$1')
    tagged = F.regexp_replace(tagged, f'"({_REST})"|{_NUMBER}', '"$1$2"')

    def last_of_each(own: Column) -> Column:
        keys, entries = F.map_keys(own), F.map_entries(own)
        repeated = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(repeated)

    # The array is handed on as an element, so it is parsed once for all that is asked of it.
    both = F.array(_whole(tagged, T.MapType(T.StringType(), T.StringType())))
    whole = F.filter(both, lambda b: (F.size(b) == 2) & (b[1][_MARK] == "1"))
    return F.when(_is_object(value), F.get(F.transform(whole, lambda b: last_of_each(b[0])), F.lit(0)))


def json_type(text: Column) -> Column:
    """The JSON type of a value from :func:`payload_fields`."""
    named = F.when(text.isNull(), "null").when(text.startswith(_STRING), "string").when(text.startswith("{"), "object").when(text.startswith("["), "array")
    return named.when(text.isin("true", "false"), "boolean").otherwise("number")


def _unmarked(text: Column) -> Column:
    return F.when(text.startswith(_STRING), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def _quoted(value: Column, fields: tuple[tuple[str, str], ...]) -> Column:
    """An unusual payload in quoted form, or NULL if it is not one JSON object.

    Values become text as written, marked where a field takes a number with an
    exponent.  If a declared field holds an object or array, the form is an object
    of which only the key ``_MARK`` is set.
    """
    declared, floats = [n for n, _ in fields], [n for n, k in fields if k == "float"]

    def plain(field: Column) -> Column:
        bare = field["key"].isin(floats) & ~field["value"].startswith(_STRING)
        return F.struct(field["key"], F.when(bare, F.concat(F.lit(_MARK), field["value"])).otherwise(_unmarked(field["value"])))

    def rewritten(own: Column) -> Column:
        held = F.exists(own, lambda e: e["key"].isin(declared) & F.coalesce(e["value"].rlike(_CONTAINER_TEXT), F.lit(False)))
        return F.when(held, F.lit(f'{{"{_MARK}":"1"}}')).otherwise(F.to_json(F.map_from_entries(F.transform(own, plain))))

    return F.get(F.transform(F.array(payload_fields(value)), rewritten), F.lit(0))


def _is_object(value: Column) -> Column:
    """Text that is one JSON object, judged by its first and last non-blank characters."""
    body = F.btrim(value, F.lit(" \t\n\r"))
    return body.startswith("{") & body.endswith("}")


def _typed(kind: str, text: Column) -> Column:
    """The typed value of a field that takes no free text; NULL where its text is not valid."""
    if kind in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(_SQL_TYPES[kind]))
    if kind == "float":
        as_float = F.replace(text, F.lit(_MARK), F.lit("")).try_cast(T.FloatType())
        return F.when(text.rlike(rf"^({_DECIMAL_TEXT}|{_MARK}.*)\z") & (F.abs(as_float) < F.lit(float("inf"))), as_float)
    if kind == "rfc3339":
        return rfc3339_to_timestamp(text)
    raise ValueError(f"unknown field kind {kind!r}")


def _any(flags: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a | b, flags, F.lit(False))


def _missing_keys(value: Column, names: list[str]) -> Column:
    keys = F.json_object_keys(value)
    return F.size(F.array_except(F.array(*[F.lit(n) for n in names]), keys)) > 0


def decode_events(log: DataFrame, layout: EventLayout, keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` into the layout's typed fields plus ``reject_reason``.

    ``keep`` lists input columns carried through (all by default).  Accepted
    rows have a NULL ``reject_reason``; use :func:`accepted` and
    :func:`rejected` to split them.
    """
    keep = list(log.columns) if keep is None else keep
    value = F.col("value")
    form = F.when(value.rlike(_UNUSUAL), _quoted(value, layout.fields)).otherwise(value)
    parsed = _parse(log, [*keep, *(["value"] if "value" not in keep else [])], layout.names, form)
    field = {n: F.col(f"_j.{n}") for n in layout.names}
    typed = {n: field[n] if k == "text" else _typed(k, field[n]) for n, k in layout.fields}
    bad = F.col(f"_j.{_MARK}").isNotNull() | _any([field[n].isNotNull() & typed[n].isNull() for n, k in layout.fields if k != "text"])
    reason = F.when(F.col("_j").isNull(), F.lit(MALFORMED))
    if layout.require_all_keys:
        some_null = _any([field[n].isNull() for n in layout.names])
        reason = reason.when(some_null & _missing_keys(value, layout.names), F.lit(MISSING_FIELD))
    reason = reason.when(bad, F.lit(BAD_VALUE))
    return parsed.select(*keep, *[typed[n].cast(_SQL_TYPES[k]).alias(n) for n, k in layout.fields], reason.alias(REASON))


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows that decoded, without the reason column."""
    return keep_where(decoded, F.col(REASON).isNull()).drop(REASON)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rows that did not decode, with ``reject_reason``."""
    return keep_where(decoded, F.col(REASON).isNotNull())


def judge_fields(log: DataFrame, layout: EventLayout, keep: list[str]) -> DataFrame:
    """Decode each declared field on its own; every payload must be one JSON object.

    Returns ``keep``, the typed fields and ``faults``, the names of the faulty
    ones in declared order.  A faulty field is NULL and leaves the others as they
    are.  An absent field is a fault if the layout requires every key.
    """
    own = log.select(*keep, F.map_from_entries(payload_fields(F.col("value"))).alias("_own"))
    texts = own.select(*keep, F.map_keys("_own").alias("_keys"), *[F.try_element_at("_own", F.lit(n)).alias(n) for n in layout.names])

    def typed(name: str, kind: str) -> Column:
        text = F.col(name)
        if kind == "text":
            return F.when(~text.rlike(_CONTAINER_TEXT), _unmarked(text))
        if kind == "float":
            return _typed(kind, F.when(text.startswith(_STRING), _unmarked(text)).otherwise(F.concat(F.lit(_MARK), text)))
        return _typed(kind, _unmarked(text))

    value = {n: typed(n, k) for n, k in layout.fields}
    bad = {n: F.col(n).isNotNull() & value[n].isNull() for n in layout.names}
    if layout.require_all_keys:
        bad = {n: b | ~F.array_contains("_keys", F.lit(n)) for n, b in bad.items()}
    faults = F.array_compact(F.array(*[F.when(b, F.lit(n)) for n, b in bad.items()]))
    return texts.select(*keep, *[v.alias(n) for n, v in value.items()], faults.alias("faults"))


def app_time_text(log: DataFrame) -> DataFrame:
    """``app_time`` as written, for payloads that are one JSON object.

    Returns the input columns plus ``app_time_text``: the string value, NULL
    when the key is absent, JSON null, or not a string.  Payloads that are
    not one JSON object give no row.
    """
    value = F.col("value")
    parsed = _parse(log, log.columns, ["app_time"])
    ok = F.col("_j").isNotNull()
    text = F.col("_j.app_time")
    # Text that does not start like a number, boolean or container came from a JSON string.
    maybe_literal = text.rlike(r"^(-|[0-9]|true$|false$|[\[{])")
    is_string = F.when(maybe_literal, _json_kind(F.try_parse_json(value), "app_time") == F.lit("STRING")).otherwise(
        F.lit(True)
    )
    out = parsed.select(*log.columns, ok.alias("_ok"), F.when(is_string, text).alias("app_time_text"))
    return keep_where(out, F.col("_ok")).drop("_ok")
