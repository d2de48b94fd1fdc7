"""Collector HTTP bodies to event records.

A body is split into records with built-in JSON functions only:

* a body that is exactly one JSON array yields its elements;
* a body that is exactly one JSON object yields it;
* a body that is exactly one other JSON value (``null``, a number, a
  string) is one malformed record;
* any other body is read line by line, each non-blank line on its own.

"Exactly one value" is tested by parsing the text and a marker after it as one
array and asking for two elements, the last being the marker: unlike parsing
the text itself, this fails on trailing content such as a second object, a
bracket or a broken line. A record is kept when it is a JSON object; anything
else, such as a string that holds JSON, is quarantined as ``malformed``.

Fields are matched to event columns by exact name and read as text, then
converted: ``event_value`` when it is a plain decimal number, times with two accepted
layouts read as UTC. A record without ``event_time`` is ``missing_time``; one
whose time cannot be read is ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally import schemas
from apptally.operators.conform import conform

# 'YYYY-MM-DD HH:MM:SS[.fff]' or 'YYYY-MM-DDTHH:MM:SS[.fff]Z', both UTC.
TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d{1,3})?|T\d{2}:\d{2}:\d{2}(?:\.\d{1,3})?Z)$"

_TEXT_FIELDS = T.StructType([T.StructField(c.name, T.StringType(), True) for c in schemas.EVENTS.input_columns])


# Standard JSON only.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "<end>"
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _blank(s: Column) -> Column:
    return F.regexp_like(s, F.lit(r"^\s*$"))


def _one_value(s: Column) -> Column:
    wrapped = F.from_json(F.concat(F.lit("["), s, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(wrapped) == 2) & (F.element_at(wrapped, -1) == _END), F.lit(False))


def _starts(s: Column, ch: str) -> Column:
    return F.coalesce(F.startswith(F.regexp_replace(s, r"^\s+", ""), F.lit(ch)), F.lit(False))


def _item(text: Column, ok: Column) -> Column:
    return F.struct(text.alias("text"), ok.alias("ok"))


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record found in a body: ``payload_id``, ``received_at``
    of the payload, ``position`` in the body, ``text`` and ``ok`` (is a
    JSON object)."""
    body = F.col("body")
    whole = _one_value(body)
    is_array = whole & _starts(body, "[")
    is_object = whole & _starts(body, "{")
    # The texts of an array's elements, and their types: a string may hold what looks like an object.
    kinds = F.transform(F.from_json(body, "array<variant>", _STRICT), lambda v: F.schema_of_variant(v))
    elements = F.zip_with(
        F.from_json(body, "array<string>", _STRICT),
        kinds,
        lambda e, kind: _item(e, F.coalesce(F.startswith(kind, F.lit("OBJECT")), F.lit(False))),
    )
    lines = F.transform(
        F.filter(F.split(body, r"\r?\n"), lambda line: ~_blank(line)),
        lambda line: _item(line, _one_value(line) & _starts(line, "{")),
    )
    items = (
        F.when(_blank(F.coalesce(body, F.lit(""))), F.array().cast("array<struct<text:string,ok:boolean>>"))
        .when(is_array, elements)
        .when(is_object, F.array(_item(body, F.lit(True))))
        .when(whole, F.array(_item(body, F.lit(False))))
        .otherwise(lines)
    )
    return payloads.select(
        "payload_id",
        F.col("received_at").alias("payload_received_at"),
        F.posexplode(items).alias("position", "item"),
    ).select("payload_id", "payload_received_at", "position", F.col("item.text").alias("text"), F.col("item.ok").alias("ok"))


def parse_utc_time(text: Column) -> Column:
    """A timestamp from one of the two accepted layouts, else NULL."""
    normal = F.concat(F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", ""), F.lit("Z"))
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss[.SSS]X"))
    return F.when(F.regexp_like(text, F.lit(TIME_LAYOUT)), parsed)


def check_payload_events(payloads: DataFrame) -> DataFrame:
    """Conformed event rows from collector bodies, with ``reason`` set on
    the records to quarantine (malformed, missing or unreadable time)."""
    records = payload_records(payloads)
    fields = records.select(
        "payload_id", "payload_received_at", "position", "text", "ok",
        F.when(F.col("ok"), F.from_json("text", _TEXT_FIELDS, _STRICT)).alias("f"),
    )
    cols = []
    for c in schemas.EVENTS.input_columns:
        v = F.col(f"f.{c.name}")
        if c.name == "event_time":
            v = parse_utc_time(v)
        elif c.name == "received_at":
            v = F.coalesce(parse_utc_time(v), F.col("payload_received_at"))
        elif c.dtype != T.StringType():
            v = F.when(F.regexp_like(v, F.lit(_DECIMAL)), v.try_cast(c.dtype))
        cols.append(v.alias(c.name))
    time_text = F.col("f.event_time")
    hint = (
        F.when(~F.col("ok"), F.lit("malformed"))
        .when(time_text.isNull(), F.lit("missing_time"))
        .when(parse_utc_time(time_text).isNull(), F.lit("bad_time"))
    )
    typed = fields.select(
        *cols, hint.alias("_hint"), F.col("text").alias("_text"), F.col("payload_id").alias("_payload")
    )
    return conform(
        typed,
        schemas.EVENTS,
        reason_hint=F.col("_hint"),
        record=F.col("_text"),
        payload_id=F.col("_payload"),
    )


def _converted(text: Column, column: schemas.Column) -> Column:
    """A field's text as the column's type, NULL where it cannot be read."""
    if isinstance(column.dtype, T.TimestampType):
        return parse_utc_time(text)
    if isinstance(column.dtype, T.StringType):
        return text
    number = text.try_cast("double") if isinstance(column.dtype, T.IntegralType) else text
    return F.when(F.regexp_like(text, F.lit(_DECIMAL)), number.try_cast(column.dtype))


def check_records(payloads: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Conformed rows of one table from bodies of JSON lines, with ``reason`` set on those to quarantine.

    Each non-blank line is one record for the body's ``target_table``;
    ``line`` is its place in the body from 1, blank lines counted. Every body
    given is read as ``spec``; one posted to another table is ``unknown_table``.
    ``arrival`` sorts records by the time their body came, its id and the line.
    """
    lines = payloads.select("payload_id", "target_table", F.col("received_at").alias("posted_at"), F.posexplode(F.split("body", r"\r?\n")).alias("at", "text"))
    fields = T.StructType([T.StructField(c.name, T.StringType()) for c in spec.input_columns])
    ok = _one_value(F.col("text")) & _starts(F.col("text"), "{")
    records = lines.where(~_blank(F.col("text"))).withColumn("ok", ok)
    records = records.withColumn("f", F.when(F.col("ok"), F.from_json("text", fields, _STRICT)))
    values = {c.name: _converted(F.col(f"f.{c.name}"), c) for c in spec.input_columns}
    if "received_at" in values:
        values["received_at"] = F.coalesce(values["received_at"], F.col("posted_at"))
    if "seq" in values:
        values["seq"] = F.lit(None).cast("long")
    time = F.col(f"f.{spec.time_column}")
    hint = (
        F.when(~F.col("target_table").eqNullSafe(F.lit(spec.name)), F.lit("unknown_table"))
        .when(~F.col("ok"), F.lit("malformed"))
        .when(time.isNull(), F.lit("missing_time"))
        .when(parse_utc_time(time).isNull(), F.lit("bad_time"))
    )
    # Character 0 sorts before all others, so an id comes before a longer one that begins with it.
    arrival = F.concat(F.lpad(F.unix_micros("posted_at").cast("string"), 20, "0"), "payload_id", F.lit("\0"), F.lpad((F.col("at") + 1).cast("string"), 10, "0"))
    typed = records.select(
        *(v.alias(name) for name, v in values.items()), hint.alias("_hint"), F.col("text").alias("_text"),
        F.col("payload_id").alias("_payload"), (F.col("at") + 1).cast("long").alias("line"), "target_table", arrival.alias("arrival"),
    )
    return conform(typed, spec, reason_hint=F.col("_hint"), record=F.col("_text"), payload_id=F.col("_payload"), keep=("line", "target_table", "arrival"))
