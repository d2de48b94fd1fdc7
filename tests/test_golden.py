"""Hand-computed cases: a dozen events, a few session versions and derived
values, with the answers worked out by reading the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apptally import schemas
from apptally.functions.urls import url_path
from apptally.operators import reports
from apptally.operators.conform import accepted, conform, conformed_events
from apptally.operators.rollups import dau_states, event_states
from apptally.operators.sessions import latest_sessions

D = dt.date
T = dt.datetime

EVENT_COLS = "app_id string, session_id string, user_id string, event_name string, event_time timestamp, platform string, utm_source string"

# (app, session, user, name, time, platform, utm_source)
G1 = [
    ("a", "s1", "u1", "session_start", T(2024, 1, 31, 23, 59, 59, 999000), "web", "google"),
    ("a", "s1", "u1", "page_view", T(2024, 2, 1, 0, 0, 0), "web", "google"),
    ("a", "s2", "u2", "session_start", T(2024, 1, 31, 8, 0, 0), "web", "google"),
    ("a", "s2", "u2", "session_start", T(2024, 1, 31, 8, 0, 0), "web", "google"),
    ("a", "s3", "u2", "page_view", T(2024, 2, 7, 23, 59, 59, 999000), "web", ""),
    ("a", "s4", "u3", "page_view", T(2024, 1, 31, 9, 0, 0), "ios", ""),
    ("a", "s4", "u3", "purchase", T(2024, 1, 31, 10, 0, 0), "ios", ""),
    ("a", "s5", "u3", "page_view", T(2024, 2, 8, 0, 0, 0), "ios", ""),
    ("a", "s6", "", "session_start", T(2024, 1, 31, 11, 0, 0), "web", ""),
    ("a", "s7", "", "session_start", T(2024, 1, 31, 12, 0, 0), "web", ""),
    ("b", "s8", "u1", "page_view", T(2024, 2, 4, 12, 0, 0), "android", ""),
    ("a", "s9", "u1", "page_view", T(2024, 1, 31, 7, 0, 0), "ios", ""),
]


@pytest.fixture(scope="module")
def events(spark):
    raw = spark.createDataFrame(G1, EVENT_COLS)
    return conformed_events(raw).cache()


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_daily_active_users(events):
    got = rows(reports.daily_active_users(dau_states(events)), "date", "app_id", "platform", "active_users", "sessions", "total_events")
    assert got == [
        (D(2024, 2, 8), "a", "ios", 1.0, 0, 1),
        (D(2024, 2, 7), "a", "web", 1.0, 0, 1),
        (D(2024, 2, 4), "b", "android", 1.0, 0, 1),
        (D(2024, 2, 1), "a", "web", 1.0, 0, 1),
        (D(2024, 1, 31), "a", "ios", 2.0, 0, 3),
        (D(2024, 1, 31), "a", "web", 3.0, 5, 5),
    ]


def test_top_events_largest_first(events):
    got = rows(reports.top_events(event_states(events)), "date", "app_id", "event_name", "event_count", "unique_users")
    assert got[0] == (D(2024, 1, 31), "a", "session_start", 5, 3.0)
    assert got[1] == (D(2024, 1, 31), "a", "page_view", 2, 2.0)
    assert sorted(got[2:]) == sorted(
        [
            (D(2024, 1, 31), "a", "purchase", 1, 1.0),
            (D(2024, 2, 1), "a", "page_view", 1, 1.0),
            (D(2024, 2, 4), "b", "page_view", 1, 1.0),
            (D(2024, 2, 7), "a", "page_view", 1, 1.0),
            (D(2024, 2, 8), "a", "page_view", 1, 1.0),
        ]
    )


def test_acquisition(events):
    got = rows(reports.acquisition(events), "date", "app_id", "utm_source", "utm_medium", "utm_campaign", "events", "sessions", "users")
    assert sorted(got) == [
        (D(2024, 1, 31), "a", "", "", "", 2, 2.0, 1.0),
        (D(2024, 1, 31), "a", "google", "", "", 3, 2.0, 2.0),
    ]


def test_retention(events):
    got = rows(reports.retention_7d(events), "first_date", "app_id", "cohort_size", "retained_7d", "retention_rate_7d")
    assert got == [(D(2024, 2, 4), "b", 1, 0, 0.0), (D(2024, 1, 31), "a", 3, 2, 66.67)]


def test_first_seen_ignores_anonymous(events):
    got = sorted(rows(reports.first_seen(events), "user_id", "app_id", "first_date"))
    assert got == [("u1", "a", D(2024, 1, 31)), ("u1", "b", D(2024, 2, 4)), ("u2", "a", D(2024, 1, 31)), ("u3", "a", D(2024, 1, 31))]


def test_duplicates_are_kept(events):
    assert events.count() == 12


# (seq, session, started, ended)
G6 = [
    (1, "s1", T(2024, 1, 10, 10), T(2024, 1, 10, 10, 30)),
    (2, "s1", T(2024, 1, 10, 10), T(2024, 1, 10, 10, 5)),
    (3, "s1", T(2024, 1, 10, 10), None),
    (4, "s2", T(2024, 1, 11, 10), None),
    (5, "s3", T(2024, 1, 12, 10), T(2024, 1, 12, 10, 10)),
    (6, "s3", T(2024, 1, 12, 10), T(2024, 1, 12, 10, 10)),
    (7, "s1", T(2024, 2, 1, 10), T(2024, 2, 1, 10, 1)),
]


def test_latest_sessions(spark):
    raw = spark.createDataFrame(
        [(seq, s, "a", st, en) for seq, s, st, en in G6],
        "seq long, session_id string, app_id string, started_at timestamp, ended_at timestamp",
    )
    sessions = accepted(conform(raw, schemas.SESSIONS), schemas.SESSIONS)
    got = sorted(r["seq"] for r in latest_sessions(sessions).collect())
    assert got == [1, 4, 6, 7]


@pytest.mark.parametrize(
    "url, path",
    [
        ("https://e.com/a/b?x=1#f", "/a/b"),
        ("https://e.com", ""),
        ("https://e.com/", "/"),
        ("", ""),
        ("https://e.com/a b", "/a b"),
        ("https://e.com/a%20b", "/a%20b"),
        ("/cart", "/cart"),
        ("app://x/y", "/y"),
        ("HTTPS://Shop.Example/Products/P-1?q=1", "/Products/P-1"),
        ("https://e.com?only=query", ""),
        ("https://e.com/café/menu#top", "/café/menu"),
    ],
)
def test_url_path(spark, url, path):
    assert spark.createDataFrame([(url,)], "u string").select(url_path("u")).collect()[0][0] == path


def test_conform_defaults_and_quarantine(spark):
    raw = spark.createDataFrame(
        [
            (None, "a", None, "x", None, T(2024, 3, 1, 1, 2, 3, 456789), None, None),
            ("e2", "a", "u", "y", 2.5, None, T(2024, 3, 1), '{"k": 1}'),
        ],
        "event_id string, app_id string, user_id string, event_name string, event_value double, "
        "event_time timestamp, received_at timestamp, properties string",
    )
    checked = conform(raw, schemas.EVENTS, ingest_time=F.lit(T(2024, 3, 2)))
    kept = accepted(checked, schemas.EVENTS).collect()
    assert len(kept) == 1
    k = kept[0]
    assert k.user_id == "" and k.properties == "{}" and k.event_value is None
    assert k.event_time == T(2024, 3, 1, 1, 2, 3, 456000) and k.received_at == T(2024, 3, 2)
    assert len(k.event_id) == 36 and k.date == D(2024, 3, 1)
    assert checked.where("reason IS NOT NULL").select("reason").collect()[0][0] == "missing_time"


def test_errors_default_severity_and_sessions_range(spark):
    errs = spark.createDataFrame(
        [("a", "T", "m", None, T(2024, 1, 1)), ("a", "T", "m", "ERROR", T(2024, 1, 1))],
        "app_id string, error_type string, error_message string, severity string, occurred_at timestamp",
    )
    got = sorted(r.severity for r in accepted(conform(errs, schemas.ERRORS), schemas.ERRORS).collect())
    assert got == ["ERROR", "error"]
    sess = spark.createDataFrame(
        [(1, "s", T(2024, 1, 1), -1), (2, "s", T(2024, 1, 1), 4294967296), (3, "s", T(2024, 1, 1), 4294967295), (4, "s", None, 1)],
        "seq long, session_id string, started_at timestamp, duration_seconds long",
    )
    reasons = {r.seq: r.reason for r in conform(sess, schemas.SESSIONS).collect()}
    assert reasons == {1: "out_of_range", 2: "out_of_range", 3: None, 4: "missing_time"}


def test_times_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        raw = spark.sql("SELECT 'e' AS event_name, timestamp_micros(1706745599999000) AS event_time")
        got = conformed_events(raw).select("date", reports.utc_hour("event_time").alias("h")).collect()[0]
        assert (got.date, got.h) == (D(2024, 1, 31), 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
