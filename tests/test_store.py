"""Stored tables: batch replay, pruned reads, expiry, compaction, upserts,
snapshots, the stream with a restart, sketches and sample data."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from apptally import schemas
from apptally.operators import reports
from apptally.operators.conform import conformed_events, conformed_sessions
from apptally.operators.rollups import dau_states
from apptally.operators.sessions import latest_sessions
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.sources import storage
from apptally.sources.storage import Store
from apptally.streaming.ingest import micro_batch_writer, start_ingest_stream
from tests.conftest import data_dir

T = dt.datetime
UTC = dt.timezone.utc


def new_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="apptally-test-"))


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw_events(spark):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.001", "app_events.parquet"))


@pytest.fixture(scope="module")
def raw_sessions(spark):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.001", "session_versions.parquet"))


def _no_random(df):
    return df.drop("event_id", "received_at")


def test_replayed_batch_replaces_its_own_rows(spark, raw_events):
    store = new_store(spark)
    ing.ingest(store, "app_events", raw_events, "b1")
    ing.ingest(store, "app_events", raw_events, "b1")
    n = conformed_events(raw_events).count()
    assert store.read("events").count() == n
    assert store.read("dau_agg").agg(F.sum("total_events")).collect()[0][0] == n
    ing.ingest(store, "app_events", raw_events, "b2")
    assert store.read("events").count() == 2 * n


def test_round_trip_and_pruned_read(spark, raw_events):
    store = new_store(spark)
    ing.ingest(store, "app_events", raw_events, "b1", with_rollups=False)
    stored = store.rows("events")
    assert multiset(_no_random(stored)) == multiset(_no_random(conformed_events(raw_events)))
    ranged = store.rows("events", start=dt.date(2025, 10, 1), end=dt.date(2025, 10, 31))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ym" in plan.split("PartitionFilters")[1].split("]")[0]
    assert ranged.where("date < '2025-10-01' OR date > '2025-10-31'").count() == 0
    assert ranged.count() == conformed_events(raw_events).where("date BETWEEN '2025-10-01' AND '2025-10-31'").count()


def test_expiry_drops_months_and_keeps_rollups(spark, raw_events):
    store = new_store(spark)
    ing.ingest(store, "app_events", raw_events, "b1")
    as_of = T(2025, 10, 16, tzinfo=UTC)
    rollup_before = multiset(store.read("dau_agg").drop("active_users"))
    first = mt.expire(store, "events", as_of)
    left = store.rows("events")
    assert left.where(F.col("event_time") + F.make_ym_interval(F.lit(2), F.lit(0)) <= F.lit(T(2025, 10, 16))).count() == 0
    assert first["rows_after"] == left.count()
    assert all(m >= 202310 for m in store.months("events"))
    second = mt.expire(store, "events", as_of)
    assert second["rows_removed"] == 0 and second["rows_after"] == first["rows_after"]
    assert multiset(store.read("dau_agg").drop("active_users")) == rollup_before
    with pytest.raises(ValueError):
        mt.backfill_rollups(store, [202310])


def test_rollup_compaction_keeps_reports(spark, raw_events):
    store = new_store(spark)
    n = raw_events.count()
    parts = raw_events.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, p in enumerate(parts):
        ing.ingest(store, "app_events", p, f"b{i}")
    before = multiset(reports.daily_active_users(store.read("dau_agg")))
    mt.compact(store, "dau_agg")
    after_rows = store.read("dau_agg")
    keys = after_rows.groupBy("date", "app_id", "platform").count()
    assert keys.where("count > 1").count() == 0
    assert multiset(reports.daily_active_users(after_rows)) == before
    assert mt.compact(store, "dau_agg") == []
    assert n >= after_rows.agg(F.sum("total_events")).collect()[0][0]


def test_events_compaction_keeps_every_row(spark, raw_events):
    store = new_store(spark)
    for i, p in enumerate(raw_events.randomSplit([1.0] * 4, seed=3)):
        ing.ingest(store, "app_events", p, f"b{i}", with_rollups=False)
    before = multiset(store.rows("events"))
    months = mt.compact(store, "events")
    assert months and all(store.batches("events", m) == [mt.COMPACTED] for m in store.months("events"))
    assert multiset(store.rows("events")) == before
    assert mt.compact(store, "events") == []


def test_batch_committed_during_a_rewrite_is_kept(spark, raw_events):
    store = new_store(spark)
    first, late = raw_events.randomSplit([3.0, 1.0], seed=9)
    ing.ingest(store, "app_events", first, "b1", with_rollups=False)
    months = store.months("events")
    seen = store.batch_listing("events", months)
    content = store.read("events").withColumn("batch_id", F.lit(mt.COMPACTED))
    ing.ingest(store, "app_events", late, "late", with_rollups=False)
    store.replace_months("events", content, months, seen)
    assert store.read("events").count() == conformed_events(raw_events).count()


def test_session_compaction_and_upsert(spark, raw_sessions):
    expected = multiset(latest_sessions(conformed_sessions(raw_sessions)))
    store = new_store(spark)
    first, rest = raw_sessions.randomSplit([7.0, 3.0], seed=11)
    ing.ingest(store, "session_versions", first, "first")
    mt.compact_sessions(store)
    mt.upsert_sessions(store, conformed_sessions(rest))
    assert multiset(store.read("sessions").drop("batch_id")) == expected
    mt.upsert_sessions(store, conformed_sessions(rest))
    assert multiset(store.read("sessions").drop("batch_id")) == expected
    assert mt.compact_sessions(store) == []


def test_snapshot_and_restore(spark, raw_events):
    store = new_store(spark)
    ing.ingest(store, "app_events", raw_events, "b1")
    as_of = T(2025, 12, 1, tzinfo=UTC)
    path = mt.snapshot(store, f"{store.root}/_snapshots", as_of, tables=("events", "dau_agg"))
    with pytest.raises(FileExistsError):
        mt.snapshot(store, f"{store.root}/_snapshots", as_of, tables=("events",))
    before = multiset(store.read("events"))
    ing.ingest(store, "app_events", raw_events, "b2")
    mt.restore(store, path, tables=("events", "dau_agg"))
    assert multiset(store.read("events")) == before


def test_stream_with_restart_equals_batch(spark, raw_events):
    store = new_store(spark)
    landing = f"{store.root}/landing"
    parts = raw_events.randomSplit([1.0] * 4, seed=5)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(f"{landing}/part_{i}")
    ckpt = f"{store.root}/_ckpt"
    q = start_ingest_stream(spark, store, "app_events", f"{landing}/part_*", ckpt, name="events_test", max_files_per_trigger=1)
    q.awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        p.coalesce(1).write.parquet(f"{landing}/part_{i}")
    q = start_ingest_stream(spark, store, "app_events", f"{landing}/part_*", ckpt, name="events_test", max_files_per_trigger=1)
    q.awaitTermination()
    assert multiset(_no_random(store.rows("events"))) == multiset(_no_random(conformed_events(raw_events)))
    batch = multiset(reports.daily_active_users(dau_states(conformed_events(raw_events))))
    assert multiset(reports.daily_active_users(store.read("dau_agg"))) == batch
    # A micro-batch written twice (replayed after a failure) counts once.
    writer = micro_batch_writer(store, "app_events", "events_test")
    extra = conformed_events(parts[0]).count()
    writer(parts[0], 999)
    writer(parts[0], 999)
    total = store.read("dau_agg").agg(F.sum("total_events")).collect()[0][0]
    assert total == conformed_events(raw_events).count() + extra


def test_sketch_exact_then_close(spark):
    from apptally.functions.sketches import merged_estimate, sketch_ids

    ids = spark.range(300_000).select((F.col("id") % 7).alias("part"), F.col("id").cast("string").alias("u"))
    small = ids.where("id < 4096")
    states = ids.groupBy("part").agg(sketch_ids("u").alias("s"))
    est = states.agg(merged_estimate("s")).collect()[0][0]
    assert abs(est - 300_000) / 300_000 < 0.01
    exact = small.groupBy("part").agg(sketch_ids("u").alias("s")).agg(merged_estimate("s")).collect()[0][0]
    assert exact == 4096


def test_plans_run_without_python(spark, raw_events):
    events = conformed_events(raw_events)
    for df in (
        reports.retention_7d(events),
        reports.acquisition(events),
        reports.daily_active_users(dau_states(events)),
        latest_sessions(conformed_sessions(spark.read.parquet(os.path.join(data_dir(), "sf0.001", "session_versions.parquet")))),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_schemas_have_the_documented_widths():
    assert len(schemas.EVENTS.names) == 31
    assert len(schemas.SESSIONS.names) == 26
    assert len(schemas.PAGE_VIEWS.names) == 17
    assert len(schemas.ERRORS.names) == 18


def test_last_expiring_month_bounds_every_expired_row():
    assert mt.last_expiring_month(T(2025, 10, 16, tzinfo=UTC), 2) == 202310
    # 29 Feb plus one year is 28 Feb, so February of the leap year can still expire.
    assert mt.last_expiring_month(T(2025, 2, 28, 13, tzinfo=UTC), 1) == 202402
    # A non-UTC as_of is placed in its UTC month first.
    plus2 = dt.timezone(dt.timedelta(hours=2))
    assert mt.last_expiring_month(T(2025, 11, 1, 1, tzinfo=plus2), 2) == 202310


@pytest.mark.parametrize("as_of", [T(2024, 1, 1, tzinfo=UTC), T(2025, 9, 30, 23, 59, tzinfo=UTC), T(2027, 3, 1, tzinfo=UTC)])
def test_expiry_removes_exactly_the_expired_rows(spark, raw_events, as_of):
    store = new_store(spark)
    ing.ingest(store, "app_events", raw_events, "b1", with_rollups=False)
    rows = store.rows("events").select("event_time").collect()
    cutoff = as_of.replace(tzinfo=None)
    gone = sum(1 for r in rows if _plus_years(r.event_time, 2) <= cutoff)
    out = mt.expire(store, "events", as_of)
    assert (out["rows_before"], out["rows_removed"], out["rows_after"]) == (len(rows), gone, len(rows) - gone)
    assert store.rows("events").count() == len(rows) - gone


def _plus_years(t, n):
    try:
        return t.replace(year=t.year + n)
    except ValueError:
        return t.replace(year=t.year + n, day=28)


def test_session_compaction_checks_only_months_with_new_batches(spark, raw_sessions):
    store = new_store(spark)
    ing.ingest(store, "session_versions", raw_sessions, "b1")
    mt.compact_sessions(store)
    assert mt.uncompacted_months(store, "sessions") == [m for m in store.months("sessions") if store.batches("sessions", m) == ["b1"]]
    assert mt.compact_sessions(store) == []
    # Deliver one month's versions again: only that month holds superseded versions.
    month = sorted(store.months("sessions"))[-1]
    again = raw_sessions.where(F.year("started_at") * 100 + F.month("started_at") == month)
    ing.ingest(store, "session_versions", again, "b2")
    assert month in mt.uncompacted_months(store, "sessions")
    assert mt.compact_sessions(store) == [month]
    assert multiset(latest_sessions(store.read("sessions")).drop("ym")) == multiset(latest_sessions(conformed_sessions(raw_sessions)).drop("ym"))


def _data_files(store, table, ym):
    return [n for n in store.fs.list_files(f"{store.path(table)}/ym={ym}") if n.endswith(".parquet")]


def test_compaction_writes_the_planned_files_per_month(spark, raw_events):
    store = new_store(spark)
    for i, part in enumerate(raw_events.randomSplit([1.0] * 4, seed=3)):
        ing.ingest(store, "app_events", part, f"b{i}", with_rollups=False)
    before = multiset(store.rows("events"))
    target = 32 * 1024
    plan = store.files_for("events", store.months("events"), target)
    mt.compact(store, "events", target_file_bytes=target)
    assert multiset(store.rows("events")) == before
    counts = {m: len(_data_files(store, "events", m)) for m in store.months("events")}
    assert all(1 <= counts[m] <= plan[m] for m in counts)
    assert any(counts[m] > 1 for m in counts)
    assert all(store.batches("events", m) == [mt.COMPACTED] for m in counts)
    # At the normal target these months are one file each.
    again = new_store(spark)
    for i, part in enumerate(raw_events.randomSplit([1.0] * 4, seed=3)):
        ing.ingest(again, "app_events", part, f"b{i}", with_rollups=False)
    mt.compact(again, "events")
    assert all(len(_data_files(again, "events", m)) == 1 for m in again.months("events"))


def test_compacted_files_hold_few_event_names(spark, raw_events):
    store = new_store(spark)
    ing.ingest(store, "app_events", raw_events, "b0", with_rollups=False)
    before = multiset(store.rows("events"))
    mt.compact(store, "events", target_file_bytes=8 * 1024)
    assert multiset(store.rows("events")) == before
    names = store.read("events").where("ym = 202510").groupBy(F.input_file_name().alias("file")).agg(F.min("app_id").alias("a0"), F.max("app_id").alias("a1"), F.min(F.struct("app_id", "event_name")).alias("e0"), F.max(F.struct("app_id", "event_name")).alias("e1"), F.count("*").alias("n")).collect()
    assert len(names) > 5 and max(r.n for r in names) < 4 * sum(r.n for r in names) / len(names)
    for app in {r.a0 for r in names}:
        assert sum(r.a0 <= app <= r.a1 for r in names) <= 2 + len(names) / 2
    wanted = ("lumen_shop_web", "purchase")
    assert sum(tuple(r.e0) <= wanted <= tuple(r.e1) for r in names) <= 2 + len(names) / 10


def test_a_month_of_many_like_rows_takes_several_files(spark, monkeypatch):
    monkeypatch.setattr(storage, "TARGET_FILE_ROWS", 100, raising=False)
    store = new_store(spark)
    # Made-up events, so alike that they take next to no room in Parquet.
    raw = spark.range(1000).selectExpr("'a' AS app_id", "'click' AS event_name", "timestamp_seconds(1757000000 + id) AS event_time")
    ing.ingest(store, "app_events", raw, "b1", with_rollups=False)
    mt.compact(store, "events")
    per_file = [r["count"] for r in store.read("events").groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 1000 and max(per_file) < 200
