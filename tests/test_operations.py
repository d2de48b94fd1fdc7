"""Operations reports: quarantine examples checked against a plain Python
reading of the rejects, the rollup compaction report on real deliveries and
on built rollup rows, and error bursts on built hourly counts."""

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import pytest

from apptally import schemas
from apptally.operators import quality, reports
from apptally.plans import entrypoints as ep
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.sources.raw import read_all_raw
from apptally.sources.storage import Store
from tests.conftest import data_dir

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_samples_match_brute_force(spark, scale):
    raw_dir = os.path.join(data_dir(), scale)
    rejects = ing.quarantined(read_all_raw(spark, raw_dir)).collect()
    groups = defaultdict(list)
    for r in rejects:
        groups[(r.source_table, r.reason)].append((r.record, r.payload_id))
    want = {k: (len(v), min(v, key=lambda x: (x[0], x[1] is not None, x[1] or ""))) for k, v in groups.items()}
    got = {(r.source_table, r.reason): (r.rejected, (r.sample_record, r.sample_payload_id)) for r in ep.quarantine_samples(spark, raw_dir).collect()}
    assert got == want
    report = {(r.source_table, r.reason): r.rejected for r in ep.quarantine_report(spark, raw_dir).collect()}
    assert report == {k: v[0] for k, v in got.items()}


def test_rollup_compaction_report_on_deliveries(spark, small_dir):
    out = ep.rollup_compaction_report(spark, small_dir).collect()
    assert {r.table_name for r in out} == set(schemas.ROLLUPS)
    assert all(r.same_values for r in out)
    assert all(0 < r.rows_after <= r.rows_before for r in out)
    assert any(r.rows_after < r.rows_before for r in out), "two deliveries share rollup keys"


def test_compaction_summary_flags_a_changed_value(spark):
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 4, 2)
    before = spark.createDataFrame(
        [(d1, "a", "web", 2.0, 1, 5), (d2, "a", "web", 1.0, 0, 3), (d2, "b", "ios", 1.0, 0, 1)],
        "date date, app_id string, platform string, active_users double, new_sessions long, total_events long",
    )
    after = spark.createDataFrame(
        [(d1, "a", "web", 2.0, 1, 5), (d2, "a", "web", 1.0, 0, 4), (d2, "b", "ios", 1.0, 0, 1)],
        before.schema,
    )
    rows_b = spark.createDataFrame([(202503, 3), (202504, 2)], "ym int, rows long")
    rows_a = spark.createDataFrame([(202503, 1), (202504, 2)], "ym int, rows long")
    got = {r.ym: (r.rows_before, r.rows_after, r.same_values) for r in quality.compaction_summary("dau_agg", rows_b, rows_a, before, after).collect()}
    assert got == {202503: (3, 1, True), 202504: (2, 2, False)}


def test_compacting_twice_reports_no_change(spark, small_dir):
    store = Store(spark, tempfile.mkdtemp(prefix="apptally-test-"))
    ing.load_all(store, read_all_raw(spark, small_dir, ("app_events", "event_payloads")), "twice")
    mt.compact_rollups_checked(store)
    again = mt.compact_rollups_checked(store).collect()
    assert again and all(r.same_values and r.rows_before == r.rows_after for r in again)


def _errors(spark, rows):
    return spark.createDataFrame(rows, "app_id string, error_type string, session_id string, occurred_at timestamp")


def test_error_bursts_baseline_leaves_out_the_hour(spark):
    start = dt.datetime(2025, 5, 1, tzinfo=UTC)
    rows = []
    # One error in each of 48 hours, then 12 errors in one hour (made up for the test).
    for h in range(48):
        rows.append(("app", "NetworkError", f"s{h}", start + dt.timedelta(hours=h, minutes=5)))
    burst = start + dt.timedelta(hours=20)
    rows += [("app", "NetworkError", f"b{i % 4}", burst + dt.timedelta(minutes=i)) for i in range(11)]
    # A new type that starts with a burst is one; a quiet type never bursts.
    rows += [("app", "AuthError", "", start + dt.timedelta(minutes=i)) for i in range(30)]
    rows += [("app", "TypeError", "", start + dt.timedelta(hours=6 * h)) for h in range(8)]
    new, r = sorted(reports.error_bursts(_errors(spark, rows)).collect())
    assert (new.error_type, new.errors, new.usual_per_hour, new.excess_sigma) == ("AuthError", 30, 0.0, 30.0)
    assert new.hour.replace(tzinfo=None) == start.replace(tzinfo=None)
    assert (r.app_id, r.error_type, r.errors, r.sessions) == ("app", "NetworkError", 12, 5)
    assert r.hour.replace(tzinfo=None) == burst.replace(tzinfo=None, minute=0)
    assert math.isclose(r.usual_per_hour, 47 / 47)
    assert math.isclose(r.excess_sigma, 11.0)


def test_error_bursts_needs_minimum_count(spark):
    start = dt.datetime(2025, 5, 1, tzinfo=UTC)
    # Four errors in one hour against a near-zero rate stays below the minimum (made up for the test).
    rows = [("app", "X", "", start + dt.timedelta(hours=h)) for h in (0, 100)]
    rows += [("app", "X", "", start + dt.timedelta(hours=50, minutes=i)) for i in range(4)]
    assert reports.error_bursts(_errors(spark, rows)).count() == 0
    assert reports.error_bursts(_errors(spark, rows), min_errors=4).count() == 1


def _text_row(r):
    return tuple("" if v is None else str(v) for v in r)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("source", ["app_events", "session_versions", "page_views", "app_errors"])
def test_prefiltered_rejects_equal_full_check(spark, scale, source):
    from apptally.operators.conform import rejected
    from apptally.sources.raw import read_raw

    raw = read_raw(spark, os.path.join(data_dir(), scale), source)
    full = rejected(ing.check(source, raw), source)
    fast = ing.rejects(source, raw)
    assert sorted(map(_text_row, fast.collect())) == sorted(map(_text_row, full.collect()))


def test_prefilter_keeps_rows_whose_time_needs_a_cast(spark):
    from apptally.operators.conform import may_be_rejected

    raw = spark.createDataFrame([("a", "2025-01-01 00:00:00"), ("b", "not a time")], "app_id string, event_time string")
    assert raw.where(may_be_rejected(raw, schemas.EVENTS)).count() == 2
    assert ing.rejects("app_events", raw).count() == 1


def test_error_bursts_view_for_sql(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="apptally-test-"))
    raw_dir = os.path.join(data_dir(), "sf0.01")
    ing.ingest(store, "app_errors", read_all_raw(spark, raw_dir, ("app_errors",))["app_errors"], "e1")
    assert "v_error_bursts" in ep.register_report_views(store)
    via_sql = spark.sql("SELECT app_id, error_type, hour, errors FROM v_error_bursts").collect()
    direct = reports.error_bursts(store.rows("errors")).select("app_id", "error_type", "hour", "errors").collect()
    assert via_sql and sorted(via_sql) == sorted(direct)


def test_tables_are_compared_without_shuffling_their_rows(spark):
    def same(left, right):
        found = quality.multiset_compare(*(spark.createDataFrame([(x,) for x in rows], "v string") for rows in (left, right)), "t", "l", "r")
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        return tuple(found.first())

    assert same(["a", "a", None], [None, "a", "a"]) == ("t", 3, 3, True)
    assert same(["a", "a", "b"], ["a", "b", "b"]) == ("t", 3, 3, False)
    assert same(["a", ""], ["a", None]) == ("t", 2, 2, False)
    assert same(["a"], []) == ("t", 1, 0, False)
    assert same([], []) == ("t", 0, 0, True)
