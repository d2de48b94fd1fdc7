"""Table maintenance: expiry, compaction, session upserts, rollup backfills,
snapshots and restores.

Every rewrite follows the same plan: find the affected months with one
cheap aggregation (only partition and time columns are read), rebuild those
months with a Spark job into a staging folder, then swap each month folder
in whole. Untouched months are never read or written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally import schemas
from apptally.functions.calendar import plus_years
from apptally.operators.quality import compaction_summary, multiset_compare
from apptally.operators.reports import dau_rollup_report, event_rollup_report
from apptally.operators.rollups import merge_partials
from apptally.operators.sessions import closing_versions, latest_sessions, superseded_months, with_month
from apptally.plans.ingest import ROLLUP_BUILDERS
from apptally.sources.storage import TARGET_FILE_BYTES, Store

COMPACTED = "compacted"


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)


def _ts_lit(ts: dt.datetime):
    ts = _utc(ts)
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


# -- expiry ---------------------------------------------------------------------


def expired(spec: schemas.TableSpec, as_of: dt.datetime):
    """A row expires when its time plus the lifetime is at or before as_of."""
    return plus_years(spec.time_column, spec.lifetime_years) <= _ts_lit(as_of)


def last_expiring_month(as_of: dt.datetime, years: int) -> int:
    """The latest month (YYYYMM) that can hold a row expired at ``as_of``.

    A row of a later month is at or after the first of the next month, and
    that instant plus whole years is still a first of a month after as_of.
    """
    ts = _utc(as_of).astimezone(dt.timezone.utc)
    return (ts.year - years) * 100 + ts.month


def expire(store: Store, table: str, as_of: dt.datetime) -> dict:
    """Remove expired rows of one table; returns row counts before/after.

    Rollups have no lifetime and are never touched. Only months up to the
    last one that can hold an expired row are scanned for expired rows
    (later months are pruned by partition, not read); months without one
    are not rewritten, and months left empty are dropped. The total row
    count reads no column.
    """
    spec = schemas.STORED[table]
    df = store.read(table)
    before = df.count()
    if spec.lifetime_years is None:
        return {"table_name": table, "rows_before": before, "rows_removed": 0, "rows_after": before}
    candidates = df.where(F.col("ym") <= last_expiring_month(as_of, spec.lifetime_years))
    per_month = candidates.groupBy("ym").agg(F.count_if(expired(spec, as_of)).alias("gone")).where(F.col("gone") > 0).collect()
    removed = sum(r["gone"] for r in per_month)
    months = [r["ym"] for r in per_month]
    if months:
        with store.writer_lock(table):
            seen = store.batch_listing(table, months)
            survivors = store.read_batches(table, seen).where(~expired(spec, as_of))
            store.replace_months(table, survivors, months, seen, store.files_for(table, months))
    # The latest date ever used decides which rollups can still be rebuilt.
    known = store.notes(table).get("expired_as_of")
    latest = max(_utc(as_of), dt.datetime.fromisoformat(known)) if known else _utc(as_of)
    store.note(table, "expired_as_of", latest.isoformat())
    return {"table_name": table, "rows_before": before, "rows_removed": removed, "rows_after": before - removed}


# -- compaction -------------------------------------------------------------------


def _compacted_content(store: Store, table: str, seen: dict[int, set[str]]) -> DataFrame:
    rows = store.read_batches(table, seen)
    if "keys" in schemas.STORED[table].extra:
        merged = merge_partials(rows.drop("batch_id"), table)
        return merged.withColumn("ym", F.year("date") * 100 + F.month("date")).withColumn("batch_id", F.lit(COMPACTED))
    if table == "sessions":
        return latest_sessions(rows, keep=("arrival",)).withColumn("batch_id", F.lit(COMPACTED))
    return rows.withColumn("batch_id", F.lit(COMPACTED))


def uncompacted_months(store: Store, table: str) -> list[int]:
    """Months holding any settled batch besides the compacted one (a listing only).

    A month held as the compacted batch alone has one row per key, so it
    can hold no superseded session version and no partial rollup rows.
    """
    return [ym for ym, batches in sorted(store.settled_listing(table).items()) if batches - {COMPACTED}]


def compact(store: Store, table: str, target_file_bytes: int = TARGET_FILE_BYTES) -> list[int]:
    """Fold each month's batches into one; returns the months rewritten.

    Each month is written as about its stored size over
    ``target_file_bytes`` files, or one for every million rows if that is more,
    sorted on the table's sort key.
    Raw tables keep every row (files are merged and re-sorted); rollups keep
    one row per key with the union of the states; sessions keep the winning
    version of each session. A month already held as one compacted batch is
    left alone, so a second run changes nothing.
    """
    months = uncompacted_months(store, table)
    if not months:
        return []
    with store.writer_lock(table):
        seen = store.settled_listing(table, months)
        content = _compacted_content(store, table, seen)
        store.replace_months(table, content, months, seen, store.files_for(table, months, target_file_bytes), merged_into=COMPACTED)
    return months


REPORT_OF_ROLLUP = {"dau_agg": dau_rollup_report, "event_daily_agg": event_rollup_report}


def _rows_per_month(df: DataFrame) -> DataFrame:
    return df.groupBy("ym").agg(F.count(F.lit(1)).alias("rows"))


def compact_rollups_checked(store: Store, tables=schemas.ROLLUPS) -> DataFrame:
    """Compact rollup tables and report, per table and month, partial rows
    before and after and whether every report value stayed the same.

    The rewrite replaces the files a lazy plan would read, so the state
    before it (rows per month and one report row per key) is first
    materialised with a reliable checkpoint in the session's checkpoint
    folder. Both sides are aggregates of the rollup, bounded by its keys.
    """
    parts = []
    for table in tables:
        report = REPORT_OF_ROLLUP[table]
        rows_before = _rows_per_month(store.read(table)).checkpoint(eager=True)
        values_before = report(store.read(table)).checkpoint(eager=True)
        compact(store, table)
        rows_after = _rows_per_month(store.read(table))
        values_after = report(store.read(table))
        parts.append(compaction_summary(table, rows_before, rows_after, values_before, values_after))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_sessions(store: Store) -> list[int]:
    """Rewrite only months holding superseded session versions.

    Only months with a batch besides the compacted one are checked, so the
    search reads the recent appends rather than the whole table.
    """
    candidates = uncompacted_months(store, "sessions")
    if not candidates:
        return []
    recent = store.read("sessions").where(F.col("ym").isin(candidates))
    months = sorted({r["ym"] for r in superseded_months(recent).collect()})
    if not months:
        return []
    with store.writer_lock("sessions"):
        seen = store.settled_listing("sessions", months)
        content = latest_sessions(store.read_batches("sessions", seen), keep=("arrival",)).withColumn("batch_id", F.lit(COMPACTED))
        store.replace_months("sessions", content, months, seen, store.files_for("sessions", months), merged_into=COMPACTED)
    return months


def upsert_sessions(store: Store, versions: DataFrame) -> list[int]:
    """Merge a batch of conformed session versions into the compacted table.

    Only the months the batch touches are read and rewritten; a stored row
    is replaced only by a version that wins under the latest-version order.
    All months are staged before the first swap.
    """
    batch = with_month(versions)
    months = sorted(r["ym"] for r in batch.select("ym").distinct().collect())
    if not months:
        return []
    with store.writer_lock("sessions"):
        seen = store.settled_listing("sessions", months)
        current = store.read_batches("sessions", seen).drop("batch_id")
        merged = latest_sessions(current.unionByName(batch, allowMissingColumns=True), keep=("arrival",))
        store.replace_months("sessions", merged.withColumn("batch_id", F.lit(COMPACTED)), months, seen, merged_into=COMPACTED)
    return months


def close_abandoned_sessions(store: Store, batch_id: str) -> DataFrame:
    """Add a closing version for every session whose client never reported an end; returns those added.

    The version takes its times and counts from the stored events and keeps the
    ``seq`` of the open one, so that any later version from the client with the
    same end wins. Closed sessions are left alone: a second run adds nothing.
    """
    latest = latest_sessions(store.read("sessions", hidden=True), keep=("arrival",))
    store.write("sessions", closing_versions(latest, store.rows("events")).drop("ym"), batch_id)
    return store.read("sessions", batch_id=batch_id).drop("batch_id")


# -- rollup backfill ----------------------------------------------------------


def _month_start(ym: int) -> dt.datetime:
    return dt.datetime(ym // 100, ym % 100, 1, tzinfo=dt.timezone.utc)


def backfill_rollups(store: Store, months: list[int]) -> list[int]:
    """Rebuild the store's rollups of the chosen months from the stored events.

    A month that may have lost events to expiry is refused: its rollups
    are the only complete record left.
    """
    note = store.notes("events").get("expired_as_of")
    if note:
        as_of = dt.datetime.fromisoformat(note)
        lost = [m for m in months if _month_start(m).replace(year=_month_start(m).year + schemas.EVENTS.lifetime_years) <= as_of]
        if lost:
            raise ValueError(f"months {lost} have expired events; their rollups are kept as they are")
    wanted = sorted(set(months))
    events = store.read("events").where(F.col("ym").isin(wanted))
    for table in store.rollups:
        states = ROLLUP_BUILDERS[table](events).withColumn("ym", F.year("date") * 100 + F.month("date")).withColumn("batch_id", F.lit("backfill"))
        with store.writer_lock(table):
            store.replace_months(table, states, wanted, store.batch_listing(table, wanted))
    return wanted


# -- snapshots ------------------------------------------------------------------


def snapshot_name(as_of: dt.datetime) -> str:
    return _utc(as_of).strftime("%Y%m%dT%H%M%SZ")


def snapshot(store: Store, dest_root: str, as_of: dt.datetime, tables=schemas.DATA_TABLES) -> str:
    """Copy the tables into ``<dest_root>/<as_of>/``, gzip-compressed.

    An existing snapshot is never overwritten, and one gets its final name
    only when it is complete.
    """
    root = dest_root.rstrip("/")
    path, partial = f"{root}/{snapshot_name(as_of)}", f"{root}/_partial-{uuid.uuid4().hex[:12]}"
    if store.fs.exists(path):
        raise FileExistsError(f"snapshot {path} already exists")
    for t in tables:
        (
            store.read(t, hidden=True)
            .write.mode("errorifexists")
            .option("compression", "gzip")
            .partitionBy(*schemas.PARTITION_COLUMNS)
            .parquet(f"{partial}/{t}")
        )
    store.fs.rename(partial, path)
    return path


def read_snapshot(store: Store, path: str, table: str, hidden: bool = False) -> DataFrame:
    spec = schemas.STORED[table]
    copy = store.spark.read.schema(spec.stored_schema).parquet(f"{path}/{table}")
    return copy if hidden else copy.drop(*(f.name for f in spec.hidden))


def restore(store: Store, path: str, tables=schemas.DATA_TABLES) -> None:
    """Replace each table whole with its snapshot copy; until a table's swap
    the old table stays readable."""
    for t in tables:
        with store.writer_lock(t):
            store.replace_table(t, read_snapshot(store, path, t, hidden=True))


def compare_tables(left: dict[str, DataFrame], right: dict[str, DataFrame], left_label: str, right_label: str) -> DataFrame:
    """Per table: row counts of both sides and multiset equality."""
    out = None
    for t in left:
        part = multiset_compare(left[t], right[t], t, left_label, right_label)
        out = part if out is None else out.unionByName(part)
    return out

