"""SQL views registered once against the reports computed from the tables as they are."""

import datetime as dt

import pytest

from apptally.operators import reports
from apptally.operators.quality import multiset_compare
from apptally.operators.sessions import latest_sessions
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.plans.live_views import REPORTS, register_live_views
from apptally.sources.raw import read_raw
from tests.test_store import new_store


def expected(store):
    events = store.rows("events")
    return {
        "events_view": reports.events_view(events),
        "v_daily_active_users": reports.daily_active_users(store.read("dau_agg")),
        "v_top_events": reports.top_events(store.read("event_daily_agg")),
        "v_acquisition": reports.acquisition(events),
        "v_retention_7d": reports.retention_7d(events),
        "latest_sessions": latest_sessions(store.read("sessions", hidden=True)),
    }


@pytest.mark.parametrize("database", [None, "dashboards"])
def test_views_show_every_later_change(spark, small_dir, database):
    store = new_store(spark)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    prefix = f"{database}." if database else ""
    register_live_views(store, database)
    assert all(spark.sql(f"SELECT * FROM {prefix}{view}").count() == 0 for view in REPORTS)

    def check():
        for view, want in expected(store).items():
            got = spark.sql(f"SELECT * FROM {prefix}{view}")
            assert got.columns == want.columns
            assert multiset_compare(got, want, view, "got", "want").first().same, view

    events = read_raw(spark, small_dir, "app_events")
    ing.ingest(store, "app_events", events.where("hash(session_id) % 2 = 0"), "b1")
    ing.ingest(store, "session_versions", read_raw(spark, small_dir, "session_versions"), "b1")
    check()
    ing.ingest(store, "app_events", events.where("hash(session_id) % 2 != 0"), "b2")
    for table in ("events", "sessions", "dau_agg", "event_daily_agg"):
        mt.compact(store, table)
    check()
    if not database:
        path = mt.snapshot(store, f"{store.root}/_snapshots", dt.datetime(2026, 1, 1, tzinfo=dt.UTC))
        mt.expire(store, "events", dt.datetime(2027, 10, 16, tzinfo=dt.UTC))
        check()
        mt.restore(store, path)
        check()
