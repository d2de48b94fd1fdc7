"""Collector bodies: the Spark split and conversion against a brute-force
Python reading of the same rules, on the delivered bodies and on made-up
bodies with every shape of damage."""

import datetime as dt
import json
import os
import re

import pytest

from apptally import schemas
from apptally.operators.conform import accepted, rejected
from apptally.sources.payloads import check_payload_events, payload_records
from tests.conftest import data_dir

_MISSING = object()
_LAYOUT = re.compile(r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d{1,3})?|T\d{2}:\d{2}:\d{2}(?:\.\d{1,3})?Z)$")


def _loads(text):
    try:
        return json.loads(text, parse_constant=lambda c: _MISSING)
    except ValueError:
        return _MISSING


def brute_records(body):
    """(text-or-object, is_object) per record, following the stated rules."""
    if body is None or body.strip(" \t\r\n") == "":
        return []
    whole = _loads(body)
    if whole is not _MISSING:
        if isinstance(whole, list):
            return [(e, isinstance(e, dict)) for e in whole]
        return [(whole, isinstance(whole, dict))]
    out = []
    for line in re.split(r"\r?\n", body):
        if line.strip(" \t\r\n") == "":
            continue
        v = _loads(line)
        out.append((v, isinstance(v, dict)))
    return out


def brute_time(v):
    if not isinstance(v, str) or not _LAYOUT.match(v):
        return None
    s = v.replace("T", " ").rstrip("Z")
    try:
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
        t = dt.datetime.strptime(s, fmt)
    except ValueError:
        return None
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)


def brute_reason(obj, ok):
    if not ok:
        return "malformed"
    if obj.get("event_time") is None:
        return "missing_time"
    if brute_time(obj["event_time"]) is None:
        return "bad_time"
    return None


def _spark_payloads(spark, bodies):
    rows = [(f"p{i}", dt.datetime(2025, 10, 1, 12, 0, 0), "application/json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAYLOADS_SCHEMA)


# Made-up collector bodies for the test, one per kind of shape or damage.
MADE_UP_BODIES = [
    '{"app_id": "a", "user_id": "u1", "event_name": "click", "event_time": "2025-10-03 14:22:01.123"}',
    '{\n  "app_id": "a",\n  "event_name": "view",\n  "event_time": "2025-10-03T14:22:01.5Z"\n}',
    '[{"app_id": "a", "event_name": "x", "event_time": "2025-10-03 14:22:01"}, 7, null, {"event_name": "y"}]',
    '{"event_name": "a", "event_time": "2025-10-03 01:02:03"}\n\n{"event_name": "b", "event_time": "yesterday"}\n{"broken": ',
    "null",
    "",
    "   \n  ",
    "<html><body>502 Bad Gateway</body></html>",
    '[{"event_name": "cut", "event_time": "2025-10-03 01:02:03"}, {"event_na',
    '{"event_name": "v", "event_time": "2025-10-03 01:02:03", "event_value": "12.5", "Event_Name": "ignored"}',
    '{"event_name": "w", "event_time": "2025-10-03 01:02:03", "event_value": "abc", "extra_field": 1}',
    '{"event_name": "n", "event_time": "2025-02-30 01:02:03"}',
    '{"event_name": "t", "event_time": "2025-10-03T01:02:03"}',
    '[]',
    '{"a": 1} {"b": 2}',
    '"just a string"',
]


def _sorted(rows):
    return sorted(rows, key=repr)


def _check(spark, payloads):
    recs = payload_records(payloads).select("payload_id", "position", "ok").collect()
    got = {}
    for r in recs:
        got.setdefault(r["payload_id"], []).append((r["position"], r["ok"]))
    bodies = {r["payload_id"]: r["body"] for r in payloads.select("payload_id", "body").collect()}
    for pid, body in bodies.items():
        want = [ok for _, ok in brute_records(body)]
        have = [ok for _, ok in sorted(got.get(pid, []))]
        assert have == want, (pid, body[:300], have, want)

    checked = check_payload_events(payloads)
    kept = accepted(checked, schemas.EVENTS).select("event_name", "event_time", "event_value", "app_id").collect()
    bad = rejected(checked, "event_payloads").select("payload_id", "reason").collect()
    want_kept, want_bad = [], []
    for pid, body in bodies.items():
        for obj, ok in brute_records(body):
            reason = brute_reason(obj, ok)
            if reason:
                want_bad.append((pid, reason))
                continue
            value = obj.get("event_value")
            if isinstance(value, bool) or value is None:
                value = None
            else:
                try:
                    value = float(value)
                except (TypeError, ValueError):
                    value = None
            name = obj.get("event_name")
            want_kept.append((
                "" if name is None else (name if isinstance(name, str) else json.dumps(name)),
                brute_time(obj["event_time"]),
                value,
                obj.get("app_id") if isinstance(obj.get("app_id"), str) else ("" if obj.get("app_id") is None else str(obj.get("app_id"))),
            ))
    assert _sorted(tuple(r) for r in bad) == _sorted(want_bad)
    assert _sorted((r[0], r[1], r[2], r[3]) for r in kept) == _sorted(want_kept)


def test_made_up_bodies(spark):
    _check(spark, _spark_payloads(spark, MADE_UP_BODIES))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivered_bodies(spark, scale):
    path = os.path.join(data_dir(), scale, "event_payloads.parquet")
    _check(spark, spark.read.parquet(path))

