"""Jobs over a folder of deliveries against the raw rows themselves."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from apptally import schemas
from apptally.operators.sessions import latest_sessions
from apptally.plans import entrypoints as ep
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.sources.raw import read_raw
from apptally.sources.storage import Store
from tests.compare import duck_rows, normalized
from tests.conftest import data_dir

TIMES = {"events": ("app_events", "event_time"), "sessions": ("session_versions", "started_at"), "page_views": ("page_views", "viewed_at"), "errors": ("app_errors", "occurred_at")}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_append_subset_fills_what_is_not_named(spark, folder):
    found = ep.append_subset(spark, folder)
    assert found.columns == schemas.EVENTS.names
    rows = found.collect()
    named = "coalesce(app_id, ''), coalesce(session_id, ''), coalesce(user_id, ''), coalesce(event_name, ''), event_value, date_trunc('millisecond', timezone('UTC', event_time)), coalesce(platform, ''), coalesce(page_url, '')"
    _, want = duck_rows(folder, f"SELECT {named} FROM app_events WHERE event_time IS NOT NULL")
    assert normalized(tuple(r[c] for c in ep.SUBSET_COLUMNS) for r in rows) == normalized(want)
    given = {*ep.SUBSET_COLUMNS, "event_id", "received_at", "properties", "date"}
    assert all(r[c] == "" for r in rows for c in found.columns if c not in given)
    assert all(r.properties == "{}" and r.date == r.event_time.date() and r.received_at for r in rows)
    assert len({r.event_id for r in rows}) == len(rows)


def test_a_date_range_comes_back_whole(spark, folder):
    found = ep.table_roundtrip(spark, folder)
    _, want = duck_rows(folder, "SELECT coalesce(page_title, ''), coalesce(properties, '{}'), event_value, date_trunc('millisecond', timezone('UTC', event_time)) FROM app_events WHERE timezone('UTC', event_time) >= '2025-10-01' AND timezone('UTC', event_time) < '2025-11-01'")
    assert normalized(found.select("page_title", "properties", "event_value", "event_time").collect()) == normalized(want)
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*ym#\d+ >= 202510[^\]]*ym#\d+ <= 202510", plan)


def test_load_all_accounts_for_every_record(spark, folder):
    rows = {r.source_table: r for r in ep.load_all(spark, folder).collect()}
    assert set(rows) == set(schemas.RAW_TABLES)
    assert all(r.read_records == r.written_rows + r.quarantined for r in rows.values())
    for target, (source, time) in TIMES.items():
        total, timed = duck_rows(folder, f"SELECT count(*), count({time}) FROM {source}")[1][0]
        assert rows[source].target_table == target and rows[source].read_records == total
        assert rows[source].written_rows == timed if target != "sessions" else rows[source].written_rows <= timed


def test_expiry_removes_rows_past_their_lifetime(spark, folder):
    rows = {r.table_name: r for r in ep.expire_all(spark, folder).collect()}
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in rows.values())
    assert rows["dau_agg"].rows_removed == rows["event_daily_agg"].rows_removed == 0
    for table, (source, time) in TIMES.items():
        last = "2024-10-16" if table == "errors" else "2023-10-16"
        gone = duck_rows(folder, f"SELECT count(*) FROM {source} WHERE date_trunc('millisecond', timezone('UTC', {time})) <= '{last}'")[1][0][0]
        # Sessions with counts out of range are never stored.
        assert rows[table].rows_removed == gone if table != "sessions" else rows[table].rows_removed <= gone


@pytest.mark.parametrize(("job", "table", "as_of"), [
    (ep.expire_events, "events", "2023-10-16"), (ep.expire_page_views, "page_views", "2023-10-16"), (ep.expire_errors, "errors", "2025-10-16")])
def test_expired_tables_keep_all_other_rows(spark, small_dir, job, table, as_of):
    source, time = TIMES[table]
    _, want = duck_rows(small_dir, f"SELECT date_trunc('millisecond', timezone('UTC', {time})), coalesce(app_id, '') FROM {source} WHERE date_trunc('millisecond', timezone('UTC', {time})) > '{as_of}'")
    assert normalized(job(spark, small_dir).select(time, "app_id").collect()) == normalized(want)


def test_snapshots_equal_their_tables(spark, small_dir):
    rows = ep.snapshot_tables(spark, small_dir).collect()
    assert {r.table_name for r in rows} == set(schemas.DATA_TABLES)
    assert all(r.same_content and r.source_rows == r.snapshot_rows > 0 for r in rows)


def test_paths_are_cut_out_of_urls(spark, folder):
    def path(url):
        rest = re.split(r"[?#]", url)[0]
        if "//" in rest:
            rest = rest.split("//", 1)[1]
            return rest[rest.index("/"):] if "/" in rest else ""
        return rest if rest.startswith("/") else "/" + rest.split("/", 1)[1] if "/" in rest else ""

    rows = ep.page_paths(spark, folder).collect()
    assert len(rows) == duck_rows(folder, "SELECT count(viewed_at) FROM page_views")[1][0][0]
    assert [r.path for r in rows] == [path(r.url) for r in rows]


def test_events_have_calendar_columns(spark, folder):
    rows = ep.events_view(spark, folder).collect()
    assert len(rows) == duck_rows(folder, "SELECT count(event_time) FROM app_events")[1][0][0]
    for r in rows:
        day = r.event_time.date()
        week = day - dt.timedelta(days=day.isoweekday() % 7)
        assert (r.event_date, r.event_hour, r.day_of_week, r.event_week, r.event_month) == (day, r.event_time.hour, day.isoweekday(), week, day.replace(day=1))


def test_analysts_can_ask_in_sql(spark, small_dir):
    found = {r.app_id: r for r in ep.adhoc_sql(spark, small_dir).collect()}
    for column, (source, time) in {"events": TIMES["events"], "page_views": TIMES["page_views"], "errors": TIMES["errors"]}.items():
        want = Counter(dict(duck_rows(small_dir, f"SELECT coalesce(app_id, ''), count(*) FROM {source} WHERE {time} IS NOT NULL GROUP BY ALL")[1]))
        assert {a: r[column] for a, r in found.items() if r[column]} == want


def test_a_user_can_have_their_data(spark, folder):
    rows = ep.export_user(spark, folder).collect()
    for table, (source, time) in TIMES.items():
        want = duck_rows(folder, f"SELECT date_trunc('millisecond', timezone('UTC', {time})) FROM {source} WHERE user_id = 'usr_synthetic_probe' AND {time} IS NOT NULL")[1]
        assert normalized((r.at,) for r in rows if r.table_name == table) == normalized(want)
    assert all(json.loads(r.record)["user_id"] == "usr_synthetic_probe" and json.loads(r.record)["app_id"] == r.app_id for r in rows)
    assert ep.export_user(spark, folder, "nobody").count() == 0


def test_closing_sessions_twice_adds_nothing(spark, small_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    for source in ("session_versions", "app_events"):
        ing.ingest(store, source, read_raw(spark, small_dir, source), "b1", with_rollups=False)
    before = latest_sessions(store.read("sessions"))
    still_closed = normalized(before.where("ended_at is not null").collect())
    n, opened = before.count(), before.where("ended_at is null").count()
    assert mt.close_abandoned_sessions(store, "c1").count() == opened > 0
    assert mt.close_abandoned_sessions(store, "c2").count() == 0
    after = latest_sessions(store.read("sessions"))
    assert after.count() == n and after.where("ended_at is null").count() == 0
    assert set(still_closed) <= set(normalized(after.collect()))
