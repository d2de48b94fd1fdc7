"""Users' active days, new users from a stream, and duration percentiles."""

import datetime as dt
import os

from pyspark.sql import functions as F

from apptally.operators import activity
from apptally.operators.conform import conformed_events
from apptally.operators.reports import first_seen
from apptally.operators.sessions import latest_sessions
from apptally.plans import entrypoints as ep
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.sources.raw import read_raw
from apptally.sources.storage import Store
from apptally.streaming.new_users import start_new_users_stream
from tests.conftest import data_dir
from tests.test_reruns import events


def test_activity_is_the_same_for_any_split_and_after_a_compaction(spark, small_dir, tmp_path):
    raw = read_raw(spark, small_dir, "app_events")
    store = Store(spark, str(tmp_path), rollups=("dau_agg", "user_activity"))
    for part in (0, 1, 0):
        ing.ingest(store, "app_events", raw.where(F.abs(F.hash("event_id")) % 2 == part), f"b{part}")
    ing.ingest(store, "app_events", raw.where("event_id is null"), "b2")
    want = {tuple(r) for r in conformed_events(raw).where("user_id != ''").select("app_id", "user_id", "date").distinct().collect()}
    for _ in range(2):
        days = activity.active_days(store.read("user_activity")).collect()
        assert len(days) == len(want) and {tuple(r) for r in days} == want
        mt.compact(store, "user_activity")
    assert not store.exists("event_daily_agg")


def new_users_of(store):
    return {(r.date, r.app_id): r.new_users for r in activity.new_users(store.read("new_users")).collect()}


def test_new_users_follow_late_events(spark, tmp_path):
    store, day = Store(spark, f"{tmp_path}/store"), lambda m, d: (dt.date(2025, m, d), "tidy_notes")
    for k, (days, want) in enumerate([([(9, 5)], (9, 5)), ([(9, 7), (10, 1)], (9, 5)), ([(8, 30), (9, 2)], (8, 30))]):
        events(spark, *days).coalesce(1).write.parquet(f"{tmp_path}/landing/part{k}")
        start_new_users_stream(spark, store, "app_events", f"{tmp_path}/landing/*", f"{tmp_path}/progress").awaitTermination()
        assert new_users_of(store) == {day(*want): 1}


def test_new_users_equal_first_seen(spark, small_dir, tmp_path):
    raw, store = read_raw(spark, small_dir, "app_events"), Store(spark, f"{tmp_path}/store")
    for k in range(3):
        raw.where(F.coalesce(F.abs(F.hash("event_id")), F.lit(0)) % 3 == k).coalesce(1).write.parquet(f"{tmp_path}/landing/part{k}")
    for _ in range(2):
        start_new_users_stream(spark, store, "app_events", f"{tmp_path}/landing/*", f"{tmp_path}/progress", max_files_per_trigger=1).awaitTermination()
    want = first_seen(conformed_events(raw)).groupBy("first_date", "app_id").count().collect()
    assert new_users_of(store) == {(r.first_date, r.app_id): r["count"] for r in want}


def test_percentiles_have_the_stated_ranks(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    values = {}
    sessions = latest_sessions(ep.sessions_of(spark, folder)).select("date", "app_id", F.col("duration_seconds").alias("v"))
    pages = ep.page_views_of(spark, folder).select("date", "app_id", F.col("time_on_page_s").alias("v"))
    for measure, rows in (("session_duration", sessions), ("time_on_page", pages)):
        for r in rows.where("v is not null").collect():
            for period, start in (("day", r.date), ("month", r.date.replace(day=1))):
                values.setdefault((measure, period, start, r.app_id), []).append(r.v)
    found = {(r.measure, r.period, r.period_start, r.app_id): r for r in ep.duration_percentiles(spark, folder).collect()}
    assert found.keys() == values.keys()
    for key, known in values.items():
        n = len(known)
        assert found[key].measured == n
        for q, v in ((0.5, found[key].median), (0.95, found[key].p95)):
            assert min(known) <= v <= max(known)
            assert sum(x < v for x in known) <= (q + 0.01) * n + 1 and sum(x <= v for x in known) >= (q - 0.01) * n - 1
