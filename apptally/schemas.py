"""Table definitions: columns, types, fill rules, time column, sort key, lifetime.

Every stored table is Parquet partitioned by ``ym`` (year * 100 + month of
``date``) and ``batch_id`` (the delivery or micro-batch that wrote the rows),
so that a month can be pruned on read and a replayed batch replaces exactly
its own files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# How an omitted (NULL or absent) input value is filled on ingest.
EMPTY = "empty"  # ''
EMPTY_JSON = "empty_json"  # '{}'
KEEP_NULL = "null"  # stays NULL
ZERO = "zero"  # 0
NEW_UUID = "uuid"  # a new random UUID
INGEST_TIME = "ingest_time"  # the time of the ingest run
SEVERITY_ERROR = "severity_error"  # 'error'
REQUIRED_TIME = "required_time"  # row is quarantined when missing
AS_GIVEN = "as_given"  # kept as delivered
DERIVED = "derived"  # computed by ingest, never supplied

PARTITION_COLUMNS = ("ym", "batch_id")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    fill: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    time_column: str | None
    sort_key: tuple[str, ...]
    lifetime_years: int | None
    raw_table: str | None = None
    extra: dict = field(default_factory=dict)
    # Stored beside the table's own columns and read only on request.
    hidden: tuple[T.StructField, ...] = ()
    # So many columns of the sort key have few values, by which rewritten files are cut.
    clustered: int = 1

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def input_columns(self) -> list[Column]:
        return [c for c in self.columns if c.fill != DERIVED]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(
            [*self.schema.fields, *self.hidden]
            + [T.StructField("ym", T.IntegerType(), True), T.StructField("batch_id", T.StringType(), True)]
        )


S, D, L, TS, DT, SH, B = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.TimestampType(),
    T.DateType(),
    T.ShortType(),
    T.BinaryType(),
)


def _cols(*specs: tuple[str, T.DataType, str]) -> tuple[Column, ...]:
    return tuple(Column(n, t, f) for n, t, f in specs)


def _strings(fill: str, *names: str) -> list[tuple[str, T.DataType, str]]:
    return [(n, S, fill) for n in names]


EVENTS = TableSpec(
    name="events",
    raw_table="app_events",
    columns=_cols(
        ("event_id", S, NEW_UUID),
        *_strings(EMPTY, "app_id", "session_id", "user_id", "anonymous_id", "event_name", "event_category", "event_label"),
        ("event_value", D, KEEP_NULL),
        ("event_time", TS, REQUIRED_TIME),
        ("received_at", TS, INGEST_TIME),
        *_strings(
            EMPTY,
            "page_url",
            "page_title",
            "page_referrer",
            "screen_name",
            "platform",
            "os",
            "os_version",
            "browser",
            "browser_version",
            "device_type",
            "country_code",
            "region",
            "city",
            "utm_source",
            "utm_medium",
            "utm_campaign",
            "utm_content",
            "utm_term",
        ),
        ("properties", S, EMPTY_JSON),
        ("date", DT, DERIVED),
    ),
    time_column="event_time",
    sort_key=("app_id", "event_name", "event_time", "user_id"),
    clustered=2,
    lifetime_years=2,
)

SESSIONS = TableSpec(
    name="sessions",
    raw_table="session_versions",
    columns=_cols(
        *_strings(EMPTY, "session_id", "app_id", "user_id", "anonymous_id"),
        ("started_at", TS, REQUIRED_TIME),
        ("ended_at", TS, KEEP_NULL),
        ("duration_seconds", L, KEEP_NULL),
        ("page_view_count", L, ZERO),
        ("event_count", L, ZERO),
        *_strings(
            EMPTY,
            "entry_page",
            "entry_referrer",
            "exit_page",
            "platform",
            "os",
            "browser",
            "device_type",
            "country_code",
            "region",
            "city",
            "utm_source",
            "utm_medium",
            "utm_campaign",
        ),
        ("is_bounce", SH, ZERO),
        ("converted", SH, ZERO),
        ("date", DT, DERIVED),
        ("seq", L, AS_GIVEN),
    ),
    time_column="started_at",
    sort_key=("app_id", "session_id"),
    lifetime_years=2,
    # Session counters are unsigned 32-bit in the data model.
    extra={"range_checked": ("duration_seconds", "page_view_count", "event_count"), "max_value": 4294967295},
    # When and where in a delivery a version posted as JSON arrived; such versions have no seq.
    hidden=(T.StructField("arrival", S, True),),
)

PAGE_VIEWS = TableSpec(
    name="page_views",
    raw_table="page_views",
    columns=_cols(
        ("view_id", S, NEW_UUID),
        *_strings(EMPTY, "app_id", "session_id", "user_id", "anonymous_id", "url"),
        ("path", S, DERIVED),
        *_strings(EMPTY, "title", "referrer"),
        ("viewed_at", TS, REQUIRED_TIME),
        ("time_on_page_s", L, KEEP_NULL),
        *_strings(EMPTY, "platform", "device_type", "browser", "country_code", "city"),
        ("date", DT, DERIVED),
    ),
    time_column="viewed_at",
    sort_key=("app_id", "viewed_at", "session_id"),
    lifetime_years=2,
)

ERRORS = TableSpec(
    name="errors",
    raw_table="app_errors",
    columns=_cols(
        ("error_id", S, NEW_UUID),
        *_strings(EMPTY, "app_id", "session_id", "user_id", "error_type", "error_message", "stack_trace", "component"),
        ("severity", S, SEVERITY_ERROR),
        *_strings(EMPTY, "page_url", "platform", "app_version", "os", "browser"),
        ("occurred_at", TS, REQUIRED_TIME),
        ("received_at", TS, INGEST_TIME),
        ("extra", S, EMPTY_JSON),
        ("date", DT, DERIVED),
    ),
    time_column="occurred_at",
    sort_key=("app_id", "error_type", "occurred_at"),
    clustered=2,
    lifetime_years=1,
)

# Daily partial aggregates. Sketch columns hold mergeable distinct-user
# states; counters are summed when rows of one key are merged.
DAU_AGG = TableSpec(
    name="dau_agg",
    columns=_cols(
        ("date", DT, AS_GIVEN),
        ("app_id", S, AS_GIVEN),
        ("platform", S, AS_GIVEN),
        ("active_users", B, AS_GIVEN),
        ("new_sessions", L, AS_GIVEN),
        ("total_events", L, AS_GIVEN),
    ),
    time_column=None,
    sort_key=("app_id", "platform", "date"),
    lifetime_years=None,
    extra={"keys": ("date", "app_id", "platform"), "sketches": ("active_users",), "sums": ("new_sessions", "total_events")},
)

EVENT_DAILY_AGG = TableSpec(
    name="event_daily_agg",
    columns=_cols(
        ("date", DT, AS_GIVEN),
        ("app_id", S, AS_GIVEN),
        ("event_name", S, AS_GIVEN),
        ("event_count", L, AS_GIVEN),
        ("unique_users", B, AS_GIVEN),
        ("late_events", L, AS_GIVEN),
    ),
    time_column=None,
    sort_key=("app_id", "event_name", "date"),
    lifetime_years=None,
    extra={
        "keys": ("date", "app_id", "event_name"),
        "sketches": ("unique_users",),
        "sums": ("event_count", "late_events"),
    },
)

# The days on which each identified user was active in an app: one row per month,
# ``date`` its first day, bit 0 of ``days`` for that day. Kept when events expire.
USER_ACTIVITY = TableSpec(
    name="user_activity",
    columns=_cols(("date", DT, AS_GIVEN), ("app_id", S, AS_GIVEN), ("user_id", S, AS_GIVEN), ("days", T.IntegerType(), AS_GIVEN)),
    time_column=None,
    sort_key=("app_id", "user_id"),
    lifetime_years=None,
    extra={"keys": ("date", "app_id", "user_id"), "bits": ("days",)},
)

# Changes of the number of users first seen on a day; they add up to that number.
NEW_USERS = TableSpec(
    name="new_users",
    columns=_cols(("date", DT, AS_GIVEN), ("app_id", S, AS_GIVEN), ("new_users", L, AS_GIVEN)),
    time_column=None,
    sort_key=("app_id", "date"),
    lifetime_years=None,
    extra={"keys": ("date", "app_id"), "sums": ("new_users",)},
)

# Rejected input records, kept with the reason so bad deliveries are visible.
QUARANTINE = TableSpec(
    name="quarantine",
    columns=_cols(
        ("source_table", S, AS_GIVEN),
        ("reason", S, AS_GIVEN),
        ("payload_id", S, AS_GIVEN),
        ("record", S, AS_GIVEN),
        ("date", DT, AS_GIVEN),
    ),
    time_column=None,
    sort_key=("source_table", "reason"),
    lifetime_years=None,
)

RAW_TABLES = ("app_events", "session_versions", "page_views", "app_errors", "event_payloads")
STORED = {t.name: t for t in (EVENTS, SESSIONS, PAGE_VIEWS, ERRORS, DAU_AGG, EVENT_DAILY_AGG, USER_ACTIVITY, NEW_USERS, QUARANTINE)}
DATA_TABLES = ("events", "sessions", "page_views", "errors", "dau_agg", "event_daily_agg")
ROLLUPS = ("dau_agg", "event_daily_agg")

# Quarantine reasons, in the order that decides which one a record gets.

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", S, True),
        T.StructField("received_at", TS, True),
        T.StructField("content_type", S, True),
        T.StructField("body", S, True),
    ]
)

# Bodies of JSON lines, each posted to one of the four tables.
RECORD_PAYLOADS_SCHEMA = T.StructType([T.StructField("payload_id", S, True), T.StructField("received_at", TS, True), T.StructField("target_table", S, True), T.StructField("body", S, True)])


def raw_schema(spec: TableSpec) -> T.StructType:
    """Schema of the raw delivery that feeds ``spec``: its input columns."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in spec.input_columns])
