"""JSON lines posted to any table: what is stored and what is quarantined."""

import datetime as dt
import itertools
import json

from apptally.plans import entrypoints as ep
from apptally.plans import ingest, maintenance
from apptally.sources.storage import Store
from apptally.streaming.ingest import micro_batch_writer, start_ingest_stream

POSTED = dt.datetime(2025, 10, 2, 8)

# Made up for the test.
BODIES = [
    ("p1", "events", '{"event_name":"a","event_time":"2025-10-01 10:00:00","event_value":"2.5","other":1}\n\n{"event_name":"b"}\n[1]'),
    ("p2", "sessions", '{"session_id":"s","started_at":"2025-10-01T10:00:00.5Z","ended_at":"soon","page_view_count":3}\n{"started_at":"2025-10-01 10:00:00","page_view_count":-1}'),
    ("p3", "page_views", '{"url":"https://x.test/a?b","viewed_at":"2025-10-01 10:00:00"}\r\n{"viewed_at":"yesterday"}'),
    ("p4", "errors", '{"error_type":"T","occurred_at":"2025-10-01 10:00:00"} {}'),
    ("p5", "errors", '{"error_type":"T","occurred_at":"2025-10-01 10:00:00"}'),
    ("p6", "orders", '{"event_time":"2025-10-01 10:00:00"}'),
]


def _write(spark, folder):
    rows = [(i, POSTED, t, b) for i, t, b in BODIES]
    spark.createDataFrame(rows, "payload_id string, received_at timestamp, target_table string, body string").write.parquet(f"{folder}/record_payloads.parquet")


def test_each_record_is_stored_or_has_a_reason(spark, tmp_path):
    _write(spark, tmp_path)
    rows = {(r.payload_id, r.line): r for r in ep.ingest_json_records(spark, str(tmp_path)).collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        ("p1", 1): None, ("p1", 3): "missing_time", ("p1", 4): "malformed",
        ("p2", 1): None, ("p2", 2): "out_of_range",
        ("p3", 1): None, ("p3", 2): "bad_time",
        ("p4", 1): "malformed", ("p5", 1): None, ("p6", 1): "unknown_table",
    }
    event, session, view, error = (rows[k] for k in (("p1", 1), ("p2", 1), ("p3", 1), ("p5", 1)))
    assert (event.event_value, event.received_at, event.at) == (2.5, POSTED, dt.datetime(2025, 10, 1, 10))
    assert (session.at.microsecond, session.ended_at, session.received_at) == (500_000, None, None)
    assert (view.path, error.severity, error.received_at) == ("/a", "error", POSTED)
    assert rows["p2", 2].at is None


def test_a_rerun_replaces_its_rows(spark, tmp_path):
    _write(spark, tmp_path)
    payloads = spark.read.parquet(f"{tmp_path}/record_payloads.parquet")
    store = Store(spark, str(tmp_path / "store"))
    for _ in range(2):
        ingest.ingest_records(store, payloads, "one")
    assert {t: store.rows(t).count() for t in ingest.SPEC_OF} == {"events": 1, "sessions": 1, "page_views": 1, "errors": 1}
    assert store.read("quarantine").count() == 6
    assert store.read("event_daily_agg").count() == 1


def _posted(spark, bodies):
    schema = "payload_id string, received_at timestamp, target_table string, body string"
    return spark.createDataFrame([(i, POSTED + dt.timedelta(seconds=s), t, b) for i, s, t, b in bodies], schema)


def test_a_stream_of_records_ends_alike_however_it_is_cut(spark, tmp_path):
    """The bodies are made up. Sessions are reported several times, some at the same moment."""
    session = lambda user, **more: json.dumps({"session_id": "s1", "app_id": "a", "user_id": user, "started_at": "2025-10-01 10:00:00", "seq": 9, **more})
    end = {"ended_at": "2025-10-01 11:00:00"}
    bodies = [
        ("b", 0, "sessions", session("open")),
        ("c", 1, "sessions", "\n".join([session("first", **end), session("second", **end)])),
        ("d", 1, "sessions", session("latest", **end)),
        ("a", 1, "sessions", session("least id", **end)),
        ("e", 2, "sessions", session("open again")),
        ("f", 2, "events", '{"event_name":"click","event_time":"2025-10-01 10:00:00","user_id":"u"}\n{"event_name":"click"}'),
        ("g", 3, "page_views", '{"url":"https://x.test/a","viewed_at":"2025-10-01 10:00:00"}'),
        ("h", 4, "errors", '{"error_type":"T","occurred_at":"2025-10-01 10:00:00"}'),
        ("i", 5, "orders", "{}"),
    ]
    found = []
    for name, cuts in (("one", [0, 9]), ("many", [0, 2, 3, 4, 7, 9])):
        store = Store(spark, f"{tmp_path}/{name}")
        for k, (first, last) in enumerate(itertools.pairwise(cuts)):
            _posted(spark, bodies[first:last]).coalesce(1).write.parquet(f"{tmp_path}/{name}-landing/part{k}")
            start_ingest_stream(spark, store, "record_payloads", f"{tmp_path}/{name}-landing/*", f"{tmp_path}/{name}-progress").awaitTermination()
            if k == 2:
                maintenance.compact(store, "sessions")
        rows = ep.stored_records(store).drop("event_id").collect()
        assert [r.user_id for r in rows if r.target_table == "sessions"] == ["latest"]
        assert sorted(r.reason for r in store.read("quarantine").collect()) == ["missing_time", "unknown_table"]
        assert store.read("dau_agg").agg({"total_events": "sum"}).first()[0] == 1
        found.append(sorted(map(str, rows)))
    assert found[0] == found[1] and len(found[0]) == 4


def test_a_replayed_micro_batch_replaces_its_rows(spark, tmp_path):
    _write(spark, tmp_path)
    store = Store(spark, str(tmp_path / "store"))
    write = micro_batch_writer(store, "record_payloads", "s")
    for epoch in (0, 1, 1):
        write(spark.read.parquet(f"{tmp_path}/record_payloads.parquet"), epoch)
    assert {t: store.rows(t).count() for t in ingest.SPEC_OF} == dict.fromkeys(ingest.SPEC_OF, 2)
    assert store.read("quarantine").count() == 12
