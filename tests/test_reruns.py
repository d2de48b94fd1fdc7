"""Reruns, replays, compactions and expiry in any order store every row once."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from apptally import schemas
from apptally.functions.calendar import plus_years
from apptally.operators.quality import row_digest
from apptally.operators.reports import error_bursts
from apptally.plans import ingest as ing
from apptally.plans import maintenance as mt
from apptally.plans.entrypoints import sql
from apptally.sources.payloads import check_payload_events
from apptally.streaming.ingest import micro_batch_writer, start_ingest_stream
from tests.test_store import new_store

UTC = dt.timezone.utc


def events(spark, *days):
    """Made-up events, one for each (month, day) of 2025."""
    schema = schemas.raw_schema(schemas.EVENTS)
    rows = [{"event_id": f"e{m}-{d}", "app_id": "tidy_notes", "user_id": "u1", "event_name": "click", "event_time": dt.datetime(2025, m, d, 12, tzinfo=UTC)} for m, d in days]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_a_corrected_delivery_leaves_no_old_rows(spark):
    store = new_store(spark)
    ing.ingest(store, "app_events", events(spark, (9, 1), (10, 1)), "b1")
    ing.ingest(store, "app_events", events(spark, (10, 2), (10, 3)), "b1")
    assert sorted(r.event_id for r in store.read("events").collect()) == ["e10-2", "e10-3"]
    assert store.read("dau_agg").agg(F.sum("total_events")).first()[0] == 2


def test_two_streams_of_one_table_keep_their_rows(spark, tmp_path):
    store = new_store(spark)
    for name, day in (("a", 1), ("b", 2)):
        events(spark, (9, day)).write.parquet(f"{tmp_path}/{name}/part")
        start_ingest_stream(spark, store, "app_events", f"{tmp_path}/{name}/*", f"{tmp_path}/progress-{name}").awaitTermination()
    assert store.read("events").count() == 2


def test_a_replay_after_a_compaction_counts_once(spark):
    store = new_store(spark)
    write = micro_batch_writer(store, "app_events", "s")
    write(events(spark, (9, 1)), 0)
    write(events(spark, (9, 2)), 1)
    mt.compact(store, "events")
    write(events(spark, (9, 2)), 1)
    assert store.read("events").count() == 2
    with pytest.raises(ValueError, match="compacted"):
        write(events(spark, (9, 1)), 0)


def test_an_earlier_expiry_and_a_restore_do_not_free_expired_months(spark):
    store = new_store(spark)
    ing.ingest(store, "app_events", events(spark, (9, 1), (11, 1)), "b1")
    path = mt.snapshot(store, f"{store.root}/_snapshots", dt.datetime(2026, 1, 1, tzinfo=UTC))
    mt.expire(store, "events", dt.datetime(2027, 10, 1, tzinfo=UTC))
    mt.expire(store, "events", dt.datetime(2026, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="expired"):
        mt.backfill_rollups(store, [202509])
    mt.restore(store, path)
    with pytest.raises(ValueError, match="expired"):
        mt.backfill_rollups(store, [202509])


@pytest.mark.parametrize("job", ["compaction", "restore"])
def test_a_rewrite_that_fails_at_any_move_leaves_the_table_as_it_was(spark, monkeypatch, job):
    store = new_store(spark)
    ing.ingest(store, "app_events", events(spark, (9, 1), (10, 1)), "b1")
    path = mt.snapshot(store, f"{store.root}/_snapshots", dt.datetime(2026, 1, 1, tzinfo=UTC), tables=("events",))
    ing.ingest(store, "app_events", events(spark, (9, 2), (10, 2)), "b2")
    run = (lambda: mt.compact(store, "events")) if job == "compaction" else (lambda: mt.restore(store, path, tables=("events",)))
    rename = store.fs.rename
    for failing in range(4 if job == "compaction" else 2):
        left = [failing]

        def move(src, dst, left=left):
            left[0] -= 1
            if left[0] == -1:
                raise OSError("made up for the test")
            rename(src, dst)

        monkeypatch.setattr(store.fs, "rename", move)
        with pytest.raises(OSError, match="made up"):
            run()
        assert sorted(r.event_id for r in store.read("events").collect()) == ["e10-1", "e10-2", "e9-1", "e9-2"]
    monkeypatch.setattr(store.fs, "rename", rename)
    run()
    assert store.read("events").count() == (4 if job == "compaction" else 2)


def test_a_second_rewrite_is_told_who_holds_the_table(spark):
    store = new_store(spark)
    with store.writer_lock("events"), pytest.raises(RuntimeError, match=spark.sparkContext.applicationId), store.writer_lock("events"):
        pass
    with store.writer_lock("events"):
        pass


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_years_are_added_to_the_utc_date(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        leap = F.timestamp_seconds(F.lit(int(dt.datetime(2024, 2, 29, 5, tzinfo=UTC).timestamp())))
        found = spark.range(1).select(F.unix_seconds(plus_years(leap, 2))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == dt.datetime(2026, 2, 28, 5, tzinfo=UTC).timestamp()


def test_malformed_bodies_are_quarantined(spark):
    """The bodies are made up; the last two hold the only good events."""
    good = json.dumps({"event_time": "2025-10-03 14:22:01", "event_value": "NaN"})
    plain = json.dumps({"event_time": "2025-10-03 14:22:01", "event_value": "12.5"})
    bodies = [good + "]", good + "] text", good.replace('"', "'"), json.dumps([good]), good, f"[{plain}]"]
    rows = [(str(i), dt.datetime(2025, 10, 3), "application/json", b) for i, b in enumerate(bodies)]
    found = check_payload_events(spark.createDataFrame(rows, schemas.PAYLOADS_SCHEMA)).collect()
    assert sorted((r.reason or "", r.event_value or 0.0) for r in found) == [("", 0.0), ("", 12.5)] + [("malformed", 0.0)] * 4


def test_error_bursts_compare_with_the_days_before(spark):
    start = dt.datetime(2025, 9, 1)
    rows = [("a", "TypeError", "s", start + dt.timedelta(hours=h, minutes=m)) for h in range(100) for m in range(6)]
    steady = spark.createDataFrame([*rows, ("a", "TypeError", "s", dt.datetime(1970, 1, 1))], "app_id string, error_type string, session_id string, occurred_at timestamp")
    # Only the first hour exceeds the days before it, which hold no errors.
    assert [(r.hour, r.errors) for r in error_bursts(steady).collect()] == [(start, 6)]
    loud = spark.createDataFrame([("a", "TypeError", "s", start + dt.timedelta(hours=90, seconds=i)) for i in range(40)], steady.schema)
    assert sorted(r.errors for r in error_bursts(steady.unionByName(loud)).collect()) == [6, 46]


def test_sql_sees_new_batches_and_survives_a_compaction(spark):
    store = new_store(spark)
    for i in (1, 2):
        ing.ingest(store, "app_events", events(spark, (9, i)), f"b{i}")
        assert sql(store, "SELECT count(*) FROM events").first()[0] == i
    mt.compact(store, "events")
    assert sql(store, "SELECT count(*) FROM events").first()[0] == 2


def test_row_digests_tell_null_from_empty(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None), ("", "a")], "x string, y string")
    assert rows.select(row_digest(rows.columns)).distinct().count() == 3


def test_a_batch_is_delivered_again_after_a_failed_compaction(spark, monkeypatch):
    store = new_store(spark)
    for i in (1, 2):
        ing.ingest(store, "app_events", events(spark, (9, i)), f"b{i}")
    rename = store.fs.rename

    def fail(src, dst):
        if "_retired" in dst:
            raise OSError("made up for the test")
        rename(src, dst)

    monkeypatch.setattr(store.fs, "rename", fail)
    for table in ("events", "dau_agg", "event_daily_agg"):
        with pytest.raises(OSError, match="made up"):
            mt.compact(store, table)
    monkeypatch.setattr(store.fs, "rename", rename)
    ing.ingest(store, "app_events", events(spark, (9, 1)), "b1")
    assert sorted(r.event_id for r in store.read("events").collect()) == ["e9-1", "e9-2"]
    assert store.read("dau_agg").agg(F.sum("total_events")).first()[0] == 2


def test_a_table_stays_readable_when_its_restore_is_killed(spark, monkeypatch):
    store = new_store(spark)
    ing.ingest(store, "app_events", events(spark, (9, 1)), "b1")
    path = mt.snapshot(store, f"{store.root}/_snapshots", dt.datetime(2026, 1, 1, tzinfo=UTC), tables=("events",))
    ing.ingest(store, "app_events", events(spark, (9, 2)), "b2")

    class Killed(BaseException):
        """Stands for the end of the process: nothing is undone."""

    def killed(moves, undone=None):
        store.fs.rename(*next(iter(moves)))
        raise Killed

    monkeypatch.setattr(store, "_move_all", killed)
    with pytest.raises(Killed):
        mt.restore(store, path, tables=("events",))
    monkeypatch.undo()
    assert not store.fs.exists(store.path("events"))
    assert store.read("events").count() == 2
    ing.ingest(store, "app_events", events(spark, (9, 3)), "b3")
    assert store.read("events").count() == 3
    mt.restore(store, path, tables=("events",))
    assert [r.event_id for r in store.read("events").collect()] == ["e9-1"]


def test_a_stream_reads_plain_deliveries_again_rather_than_caching_them(spark, monkeypatch):
    store = new_store(spark)
    batch = events(spark, (9, 1), (9, 2))

    def cached(*_):
        raise AssertionError("the micro-batch was cached")

    monkeypatch.setattr(type(batch), "persist", cached)
    micro_batch_writer(store, "app_events", "s")(batch, 0)
    assert store.read("events").count() == store.read("dau_agg").agg(F.sum("total_events")).first()[0] == 2
