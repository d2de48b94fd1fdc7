"""Jobs over a folder of raw deliveries.

Each function takes a session and the folder holding the raw tables
(``app_events``, ``session_versions``, ``page_views``, ``app_errors``,
``event_payloads``) and returns a DataFrame. Jobs that store tables do so in
a fresh store under the cluster's shared checkpoint folder; their result is
read back from it. Reports that need no stored state are lazy DataFrames
over the conformed deliveries.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally import schemas
from apptally.operators import conform as cf
from apptally.operators import activity, durations, journeys, quality, reports, users
from apptally.operators import sample_data as samples
from apptally.operators.rollups import dau_states
from apptally.operators.sessions import latest_sessions
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.session import configure, run_root
from apptally.sources.raw import read_all_raw, read_raw
from apptally.sources.storage import Store

UTC = dt.timezone.utc
EXPIRY_AS_OF = dt.datetime(2025, 10, 16, tzinfo=UTC)
ERRORS_EXPIRY_AS_OF = dt.datetime(2026, 10, 16, tzinfo=UTC)
SAMPLE_AS_OF = dt.datetime(2025, 12, 1, tzinfo=UTC)
SAMPLE_SEED = 20251201
ROUNDTRIP_RANGE = (dt.date(2025, 10, 1), dt.date(2025, 10, 31))
ACTIVITY_RANGE = (dt.date(2025, 9, 1), dt.date(2025, 11, 30))
BACKFILL_MONTHS = (202510, 202511)
SUBSET_COLUMNS = ("app_id", "session_id", "user_id", "event_name", "event_value", "event_time", "platform", "page_url")


def new_store(spark: SparkSession, name: str) -> Store:
    return Store(configure(spark), run_root(spark, name))


def _run_id() -> str:
    return uuid.uuid4().hex[:10]


def events_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return cf.conformed_events(read_raw(spark, raw_dir, "app_events"))


def sessions_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return cf.conformed_sessions(read_raw(spark, raw_dir, "session_versions"))


def page_views_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return cf.conformed_page_views(read_raw(spark, raw_dir, "page_views"))


def errors_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return cf.conformed_errors(read_raw(spark, raw_dir, "app_errors"))


def _ingested(spark: SparkSession, raw_dir: str, source: str, name: str, with_rollups: bool = True) -> tuple[Store, str]:
    store = new_store(spark, name)
    batch = f"{_run_id()}-{source}"
    ing.ingest(store, source, read_raw(spark, raw_dir, source), batch, with_rollups)
    return store, batch


def _stored_rollups(spark: SparkSession, raw_dir: str, name: str, tables=schemas.ROLLUPS) -> Store:
    """A store holding only the rollups of the conformed events."""
    store = new_store(spark, name)
    rows = cf.accepted(cf.conform_events(read_raw(spark, raw_dir, "app_events")), schemas.EVENTS, keep_flags=True)
    ing.store_rollups(store, rows, f"{_run_id()}-app_events", tables)
    return store


def _stored_four(spark: SparkSession, raw_dir: str, name: str) -> Store:
    store = new_store(spark, name)
    run = _run_id()
    raw = read_all_raw(spark, raw_dir, ("app_events", "session_versions", "page_views", "app_errors"))
    ing.load_all(store, raw, run)
    return store


# -- ingest -------------------------------------------------------------------


def ingest_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conform delivered events, store them with both rollups, quarantine
    rows without a time; the stored rows are returned."""
    store, batch = _ingested(spark, raw_dir, "app_events", "ingest_events")
    return store.rows("events", batch_id=batch)


def ingest_json_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parse collector bodies into events, store the accepted ones with
    their rollups and quarantine malformed records."""
    store, batch = _ingested(spark, raw_dir, "event_payloads", "ingest_json_events")
    return store.rows("events", batch_id=batch)


# What the record reports show of every table; NULL where a table has no such column.
RECORD_COLUMNS = ("received_at", "event_id", "event_value", "ended_at", "path", "severity")


def _record_values(target: str) -> dict[str, str]:
    spec = ing.SPEC_OF[target]
    same = ("app_id", "session_id", "user_id", "date", *(c for c in RECORD_COLUMNS if c in spec.names))
    return {"at": spec.time_column} | {c: c for c in same}


def _union_of_tables(parts: list[DataFrame], first: tuple[str, ...]) -> DataFrame:
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part, allowMissingColumns=True)
    return report.select(*first, "app_id", "session_id", "user_id", "at", "date", *RECORD_COLUMNS)


def ingest_json_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store JSON lines posted to any of the four tables; one row per record
    with what was stored, or why it was quarantined."""
    store = new_store(spark, "ingest_json_records")
    payloads = spark.read.parquet(f"{raw_dir}/record_payloads.parquet")
    parts = []
    for target, checked in ing.ingest_records(store, payloads, f"{_run_id()}-records").items():
        values = [F.when(F.col("reason").isNull(), F.col(c)).alias(name) for name, c in _record_values(target).items()]
        parts.append(checked.select("payload_id", "line", "target_table", "reason", *values))
    return _union_of_tables(parts, ("payload_id", "line", "target_table", "reason"))


def stored_records(store: Store) -> DataFrame:
    """What the four tables show: every event, page view and error, and the latest version of each session."""
    shown = {t: store.rows(t) for t in ing.SPEC_OF} | {"sessions": latest_sessions(store.read("sessions", hidden=True))}
    parts = [rows.select(F.lit(t).alias("target_table"), *(F.col(c).alias(name) for name, c in _record_values(t).items())) for t, rows in shown.items()]
    return _union_of_tables(parts, ("target_table",))


def ingest_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    store, batch = _ingested(spark, raw_dir, "session_versions", "ingest_sessions")
    return store.rows("sessions", batch_id=batch)


def ingest_page_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    store, batch = _ingested(spark, raw_dir, "page_views", "ingest_page_views")
    return store.rows("page_views", batch_id=batch)


def ingest_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    store, batch = _ingested(spark, raw_dir, "app_errors", "ingest_errors")
    return store.rows("errors", batch_id=batch)


def append_subset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A client insert naming eight event columns: the rest take defaults."""
    configure(spark)
    store = new_store(spark, "append_subset")
    batch = f"{_run_id()}-subset"
    subset = cf.subset_insert(read_raw(spark, raw_dir, "app_events"), list(SUBSET_COLUMNS))
    ing.ingest(store, "app_events", subset, batch)
    return store.rows("events", batch_id=batch)


def table_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store conformed events by month and read back one date range; only
    the months in range are scanned."""
    store, _ = _ingested(spark, raw_dir, "app_events", "table_roundtrip", with_rollups=False)
    start, end = ROUNDTRIP_RANGE
    return store.rows("events", start=start, end=end)


def quarantine_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return quality.quarantine_report(ing.quarantined(read_all_raw(spark, raw_dir)))


def quarantine_samples(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One example rejected record per source table and reason, with counts."""
    configure(spark)
    return quality.quarantine_samples(ing.quarantined(read_all_raw(spark, raw_dir)))


def load_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest all five deliveries in one run and report the counts."""
    store = new_store(spark, "load_all")
    raw = read_all_raw(spark, raw_dir)
    results = ing.load_all(store, raw, _run_id())
    return ing.load_report(store, raw, results)


# -- reports over conformed events ---------------------------------------------


def event_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.event_count(events_of(spark, raw_dir))


def events_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.events_view(events_of(spark, raw_dir))


def acquisition(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.acquisition(events_of(spark, raw_dir))


def acquisition_exact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.acquisition_exact(events_of(spark, raw_dir))


def first_seen(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.first_seen(events_of(spark, raw_dir))


def retention_7d(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.retention_7d(events_of(spark, raw_dir))


def active_users_exact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.active_users_exact(events_of(spark, raw_dir))


def events_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.events_by_hour(events_of(spark, raw_dir))


def events_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.events_by_weekday(events_of(spark, raw_dir))


def user_activity_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.user_activity_days(events_of(spark, raw_dir))


def sessions_from_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sessions_from_events(events_of(spark, raw_dir))


def duplicate_events_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return quality.duplicate_events_report(read_raw(spark, raw_dir, "app_events"))


def late_event_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return quality.late_event_profile(read_raw(spark, raw_dir, "app_events"))


# -- reports over the rollups ------------------------------------------------------


def dau_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the daily partial states of the events in dau_agg and read
    them back as numbers."""
    store = _stored_rollups(spark, raw_dir, "dau_rollup", ("dau_agg",))
    return reports.dau_rollup_report(store.read("dau_agg"))


def event_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _stored_rollups(spark, raw_dir, "event_rollup", ("event_daily_agg",))
    return reports.event_rollup_report(store.read("event_daily_agg"))


def daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _stored_rollups(spark, raw_dir, "daily_active_users", ("dau_agg",))
    return reports.daily_active_users(store.read("dau_agg"))


def top_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _stored_rollups(spark, raw_dir, "top_events", ("event_daily_agg",))
    return reports.top_events(store.read("event_daily_agg"))


def active_users_all_platforms(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.active_users_all_platforms(dau_states(events_of(spark, raw_dir)))


def weekly_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekly_active_users(dau_states(events_of(spark, raw_dir)))


def monthly_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_active_users(dau_states(events_of(spark, raw_dir)))


def active_users_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    start, end = ACTIVITY_RANGE
    return reports.active_users_range(dau_states(events_of(spark, raw_dir)), start, end)


# -- pages, errors, sessions ---------------------------------------------------------


def page_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.page_paths(page_views_of(spark, raw_dir))


def top_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_pages(page_views_of(spark, raw_dir))


def error_daily_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.error_daily_counts(errors_of(spark, raw_dir))


def error_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.error_versions(errors_of(spark, raw_dir))


def error_bursts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours in which an app's errors of one type far exceed their usual rate."""
    return reports.error_bursts(errors_of(spark, raw_dir))


def error_release_regressions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Releases that made errors worse, from the errors delivered while they rolled out."""
    configure(spark)
    return reports.error_release_regressions(cf.conformed_errors(spark.read.parquet(f"{raw_dir}/rollout_errors.parquet")))


def page_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return journeys.page_transitions(page_views_of(spark, raw_dir))


def purchase_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return journeys.purchase_funnel(events_of(spark, raw_dir))


def purchase_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return journeys.purchase_attribution(events_of(spark, raw_dir))


def resolved_visitors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return journeys.resolved_visitors(events_of(spark, raw_dir))


def latest_sessions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest version of each session per month and app."""
    return latest_sessions(sessions_of(spark, raw_dir))


def session_daily_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.session_daily_summary(latest_sessions(sessions_of(spark, raw_dir)))


def conversion_by_campaign(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.conversion_by_campaign(latest_sessions(sessions_of(spark, raw_dir)))


# -- expiry ------------------------------------------------------------------------


def _expired_table(spark: SparkSession, raw_dir: str, source: str, as_of: dt.datetime) -> DataFrame:
    target = ing.TARGET_OF[source]
    store, _ = _ingested(spark, raw_dir, source, f"expire_{target}")
    mt.expire(store, target, as_of)
    return store.rows(target)


def expire_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _expired_table(spark, raw_dir, "app_events", EXPIRY_AS_OF)


def expire_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _expired_table(spark, raw_dir, "session_versions", EXPIRY_AS_OF)


def expire_page_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _expired_table(spark, raw_dir, "page_views", EXPIRY_AS_OF)


def expire_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _expired_table(spark, raw_dir, "app_errors", ERRORS_EXPIRY_AS_OF)


def expire_all(spark: SparkSession, raw_dir: str, as_of: dt.datetime = EXPIRY_AS_OF) -> DataFrame:
    """Apply every table's lifetime at one as_of; rollups keep their rows."""
    store = _stored_four(spark, raw_dir, "expire_all")
    counts = [mt.expire(store, t, as_of) for t in schemas.DATA_TABLES]
    return spark.createDataFrame(
        [(c["table_name"], c["rows_before"], c["rows_removed"], c["rows_after"]) for c in counts],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint",
    )


def retention_after_expiry(spark: SparkSession, raw_dir: str) -> DataFrame:
    store, _ = _ingested(spark, raw_dir, "app_events", "retention_after_expiry", with_rollups=False)
    mt.expire(store, "events", EXPIRY_AS_OF)
    return reports.retention_7d(store.rows("events"))


def rollups_after_expiry(spark: SparkSession, raw_dir: str) -> DataFrame:
    store, _ = _ingested(spark, raw_dir, "app_events", "rollups_after_expiry")
    mt.expire(store, "events", EXPIRY_AS_OF)
    return reports.daily_active_users(store.read("dau_agg"))


def backfill_rollups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild both rollups of two months from the stored events and report
    top events for those months."""
    store, _ = _ingested(spark, raw_dir, "app_events", "backfill_rollups")
    months = list(BACKFILL_MONTHS)
    mt.backfill_rollups(store, months)
    rows = store.read("event_daily_agg").where(F.col("ym").isin(months))
    return reports.top_events(rows)


def rollup_compaction_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest both event deliveries (rows and collector bodies) as their own
    batches, so rollup keys hold several partial rows, then compact both
    rollups and report per table and month what changed."""
    store = new_store(spark, "rollup_compaction_report")
    raw = read_all_raw(spark, raw_dir, ("app_events", "event_payloads"))
    ing.load_all(store, raw, _run_id())
    return mt.compact_rollups_checked(store)


def retention_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohorts on every later day, from the users' active days that are kept when events expire."""
    store = Store(configure(spark), run_root(spark, "retention_curve"), rollups=("user_activity",))
    ing.ingest(store, "app_events", read_raw(spark, raw_dir, "app_events"), f"{_run_id()}-app_events")
    mt.expire(store, "events", EXPIRY_AS_OF)
    return activity.retention_curve(store.read("user_activity"))


def duration_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median and 95th percentile of session duration and time on page, by day and month."""
    sessions = durations.session_durations(latest_sessions(sessions_of(spark, raw_dir)))
    pages = durations.page_durations(page_views_of(spark, raw_dir))
    return durations.duration_percentiles(durations.daily_durations(sessions.unionByName(pages)))


def close_abandoned_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Close sessions that no client closed, from their stored events."""
    store = new_store(spark, "close_abandoned_sessions")
    for source in ("session_versions", "app_events"):
        ing.ingest(store, source, read_raw(spark, raw_dir, source), f"{_run_id()}-{source}", with_rollups=False)
    closed = mt.close_abandoned_sessions(store, f"{_run_id()}-closed")
    return closed.select("ym", "app_id", "session_id", "started_at", "ended_at", "duration_seconds", "event_count", "page_view_count")


def user_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = {"events": events_of(spark, raw_dir), "sessions": latest_sessions(sessions_of(spark, raw_dir)), "page_views": page_views_of(spark, raw_dir), "errors": errors_of(spark, raw_dir)}
    return users.user_profiles(tables)


def export_user(spark: SparkSession, raw_dir: str, user_id: str = "usr_synthetic_probe") -> DataFrame:
    """Everything stored about one user."""
    store = _stored_four(spark, raw_dir, "export_user")
    return users.export_user({t: store.rows(t) for t in ing.SPEC_OF}, user_id)


def experiment_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    return users.experiment_results(events_of(spark, raw_dir))


def error_issues(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.error_issues(errors_of(spark, raw_dir))


# -- snapshots, SQL, sample data ---------------------------------------------------------


def snapshot_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot all stored tables and compare each copy with its source."""
    store = _stored_four(spark, raw_dir, "snapshot_tables")
    path = mt.snapshot(store, f"{store.root}/_snapshots", SAMPLE_AS_OF)
    source = {t: store.rows(t) for t in schemas.DATA_TABLES}
    copy = {t: mt.read_snapshot(store, path, t).drop("ym", "batch_id") for t in schemas.DATA_TABLES}
    return mt.compare_tables(source, copy, "source_rows", "snapshot_rows").withColumnRenamed("same", "same_content")


def register_report_views(store: Store) -> list[str]:
    """Tables plus the dashboard views, registered for SQL by name."""
    names = store.register_views()
    events = store.rows("events")
    views = {
        "events_view": reports.events_view(events),
        "v_daily_active_users": reports.daily_active_users(store.read("dau_agg")),
        "v_top_events": reports.top_events(store.read("event_daily_agg")),
        "v_acquisition": reports.acquisition(events),
        "v_retention_7d": reports.retention_7d(events),
        "latest_sessions": latest_sessions(store.read("sessions", hidden=True)),
        "v_error_bursts": reports.error_bursts(store.rows("errors")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return names + list(views)


def sql(store: Store, text: str) -> DataFrame:
    """Run SQL over the tables and views as they are now: the views are registered anew before each query."""
    register_report_views(store)
    return store.spark.sql(text)


# An analyst question over several registered tables and views: per app,
# stored events, distinct sessions that emitted events, latest sessions,
# page views and errors.
APP_OVERVIEW_SQL = """
WITH e AS (SELECT app_id, count(*) AS events, count(DISTINCT session_id) AS event_sessions FROM events GROUP BY app_id),
     s AS (SELECT app_id, count(*) AS sessions, sum(converted) AS conversions FROM latest_sessions GROUP BY app_id),
     p AS (SELECT app_id, count(*) AS page_views FROM page_views GROUP BY app_id),
     r AS (SELECT app_id, count(*) AS errors FROM errors GROUP BY app_id),
     a AS (SELECT app_id FROM e UNION SELECT app_id FROM s UNION SELECT app_id FROM p UNION SELECT app_id FROM r)
SELECT a.app_id,
       coalesce(e.events, 0) AS events,
       coalesce(e.event_sessions, 0) AS event_sessions,
       coalesce(s.sessions, 0) AS sessions,
       coalesce(s.conversions, 0) AS conversions,
       coalesce(p.page_views, 0) AS page_views,
       coalesce(r.errors, 0) AS errors
FROM a LEFT JOIN e ON a.app_id = e.app_id LEFT JOIN s ON a.app_id = s.app_id
       LEFT JOIN p ON a.app_id = p.app_id LEFT JOIN r ON a.app_id = r.app_id
"""


def adhoc_sql(spark: SparkSession, raw_dir: str, text: str = APP_OVERVIEW_SQL) -> DataFrame:
    """Store the deliveries, register tables and views, run analyst SQL."""
    store = _stored_four(spark, raw_dir, "adhoc_sql")
    return sql(store, text)


def sample_events(spark: SparkSession, raw_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    configure(spark)
    return samples.sample_events(spark, 100_000, SAMPLE_AS_OF, seed, like=read_raw(spark, raw_dir, "app_events"))


def sample_sessions(spark: SparkSession, raw_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    configure(spark)
    return samples.sample_sessions(spark, 5_000, SAMPLE_AS_OF, seed, like=read_raw(spark, raw_dir, "session_versions"))


def sample_errors(spark: SparkSession, raw_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    configure(spark)
    return samples.sample_errors(spark, 2_000, SAMPLE_AS_OF, seed, like=read_raw(spark, raw_dir, "app_errors"))


def seed_sample_data(spark: SparkSession, raw_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Fill an empty store with the seeded samples and both rollups."""
    store = new_store(spark, "seed_sample_data")
    built = {
        "events": sample_events(spark, raw_dir, seed),
        "sessions": sample_sessions(spark, raw_dir, seed),
        "errors": sample_errors(spark, raw_dir, seed),
    }
    batch = f"sample-{seed}"
    store.write("events", built["events"], batch)
    ing.store_rollups(store, built["events"], batch)
    store.write("sessions", built["sessions"], batch)
    store.write("errors", built["errors"], batch)
    stored = {t: store.rows(t) for t in built}
    cmp = mt.compare_tables(stored, built, "rows", "sample_rows")
    return cmp.select("table_name", "rows", F.col("same").alias("same_rows"))
