"""Conform raw deliveries to a table: fill defaults, truncate times, derive
columns, and mark the rows that must be quarantined.

It is one projection over the input, so it runs inside whole-stage codegen
and needs no shuffle. Columns missing from the input act as NULL, which is
how a client insert naming only some columns is handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally import schemas
from apptally.functions.calendar import to_millis, utc_date
from apptally.functions.ids import random_uuid
from apptally.functions.urls import url_path

CHECK_COLUMNS = ("reason", "record", "payload_id")


def _source(raw: DataFrame, col: schemas.Column) -> Column:
    fields = {f.name: f.dataType for f in raw.schema.fields}
    if col.name not in fields:
        return F.lit(None).cast(col.dtype)
    if fields[col.name] == col.dtype:
        return F.col(col.name)
    return F.col(col.name).try_cast(col.dtype)


def _filled(src: Column, col: schemas.Column, now: Column) -> Column:
    fill = col.fill
    if isinstance(col.dtype, T.TimestampType):
        src = to_millis(src)
    if fill == schemas.EMPTY:
        return F.coalesce(src, F.lit(""))
    if fill == schemas.EMPTY_JSON:
        return F.coalesce(src, F.lit("{}"))
    if fill == schemas.SEVERITY_ERROR:
        return F.coalesce(src, F.lit("error"))
    if fill == schemas.ZERO:
        return F.coalesce(src, F.lit(0).cast(col.dtype))
    if fill == schemas.NEW_UUID:
        return F.coalesce(src, random_uuid())
    if fill == schemas.INGEST_TIME:
        return F.coalesce(src, now)
    return src


def conform(
    raw: DataFrame,
    spec: schemas.TableSpec,
    ingest_time: Column | None = None,
    reason_hint: Column | None = None,
    record: Column | None = None,
    payload_id: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Conformed rows of ``spec`` plus ``reason`` (NULL for rows to keep),
    ``record`` (the input row as JSON, only for rejected rows) and
    ``payload_id``. For events an ``arrived_late`` flag is added: the input
    ``received_at`` is present and falls after the end of the event's UTC date.
    Columns of ``raw`` named in ``keep`` are passed on.
    """
    now = to_millis(ingest_time if ingest_time is not None else F.current_timestamp())
    sources = {c.name: _source(raw, c) for c in spec.input_columns}
    values = {c.name: _filled(sources[c.name], c, now) for c in spec.input_columns}
    time_col = spec.time_column
    values["date"] = utc_date(values[time_col])
    if "path" in spec.names:
        values["path"] = url_path(values["url"])

    reason = F.when(values[time_col].isNull(), F.lit("missing_time"))
    if "range_checked" in spec.extra:
        top = spec.extra["max_value"]
        bad = None
        for name in spec.extra["range_checked"]:
            v = values[name]
            cond = v.isNotNull() & ((v < 0) | (v > F.lit(top)))
            bad = cond if bad is None else (bad | cond)
        reason = reason.when(bad, F.lit("out_of_range"))
    if reason_hint is not None:
        reason = F.coalesce(reason_hint, reason)

    if record is None:
        record = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
    cols = [values[n].alias(n) for n in spec.names]
    cols += [
        reason.alias("reason"),
        F.when(reason.isNotNull(), record).alias("record"),
        (payload_id if payload_id is not None else F.lit(None).cast("string")).alias("payload_id"),
    ]
    if spec.name == "events":
        received = sources["received_at"]
        late = received.isNotNull() & values["date"].isNotNull() & (utc_date(received) > values["date"])
        cols.append(late.alias("arrived_late"))
    return raw.select(*cols, *keep)


def accepted(checked: DataFrame, spec: schemas.TableSpec, keep_flags: bool = False) -> DataFrame:
    """The rows to store, with the table's columns; with ``keep_flags`` also those that only the store uses."""
    kept = checked.where(F.col("reason").isNull())
    names = [*spec.names, *(f.name for f in spec.hidden if keep_flags and f.name in checked.columns)]
    if keep_flags and "arrived_late" in checked.columns:
        names.append("arrived_late")
    return kept.select(*names)


def rejected(checked: DataFrame, source_table: str) -> DataFrame:
    """Quarantine rows: source, reason, payload id, the record, its date."""
    return checked.where(F.col("reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        "reason",
        "payload_id",
        "record",
        F.col("date"),
    )


def may_be_rejected(raw: DataFrame, spec: schemas.TableSpec) -> Column:
    """A predicate on the raw columns that holds for every row :func:`conform`
    rejects (and possibly for others).

    Filtering the raw delivery with it before conforming leaves the rejects
    unchanged, but it is a plain comparison of stored columns, so it reaches
    the Parquet scan: row groups whose null counts and min/max values rule
    out a reject are skipped rather than read. A column that must be cast
    first gives no such bound and keeps every row.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    conds = []
    time_col = next(c for c in spec.input_columns if c.name == spec.time_column)
    if fields.get(time_col.name) != time_col.dtype:
        return F.lit(True)
    conds.append(F.col(time_col.name).isNull())
    if "range_checked" in spec.extra:
        top = F.lit(spec.extra["max_value"])
        by_name = {c.name: c for c in spec.input_columns}
        for name in spec.extra["range_checked"]:
            if name not in fields:
                continue
            if fields[name] != by_name[name].dtype:
                return F.lit(True)
            conds.append((F.col(name) < 0) | (F.col(name) > top))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def rejects_of(raw: DataFrame, spec: schemas.TableSpec, source_table: str) -> DataFrame:
    """Quarantine rows of a raw delivery, reading only the row groups that
    can hold a reject."""
    return rejected(conform(raw.where(may_be_rejected(raw, spec)), spec), source_table)


def conform_events(raw: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    return conform(raw, schemas.EVENTS, ingest_time)


def conform_sessions(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.SESSIONS)


def conform_page_views(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.PAGE_VIEWS)


def conform_errors(raw: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    return conform(raw, schemas.ERRORS, ingest_time)


def conformed_events(raw: DataFrame) -> DataFrame:
    """Accepted event rows with the 31 table columns."""
    return accepted(conform_events(raw), schemas.EVENTS)


def conformed_sessions(raw: DataFrame) -> DataFrame:
    return accepted(conform_sessions(raw), schemas.SESSIONS)


def conformed_page_views(raw: DataFrame) -> DataFrame:
    return accepted(conform_page_views(raw), schemas.PAGE_VIEWS)


def conformed_errors(raw: DataFrame) -> DataFrame:
    return accepted(conform_errors(raw), schemas.ERRORS)


def subset_insert(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only the named columns of a delivery (by name, any order); the
    rest then take their defaults on conform."""
    return raw.select(*columns)
