"""Ingest jobs: conform a delivery, store the accepted rows, keep the
rollups current and quarantine the rest.

Each delivery is written as one batch. Rows, rollup states and quarantined
records of a batch share its ``batch_id``, and every write replaces that
batch's own partitions, so running the same delivery again replaces its
output instead of adding to it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally import schemas
from apptally.operators.conform import accepted, conform, rejected, rejects_of
from apptally.operators.rollups import activity_states, dau_states, event_states
from apptally.sources.payloads import check_payload_events, check_records, payload_records
from apptally.sources.storage import Store

TARGET_OF = {
    "app_events": "events",
    "event_payloads": "events",
    "session_versions": "sessions",
    "page_views": "page_views",
    "app_errors": "errors",
}
SPEC_OF = {
    "events": schemas.EVENTS,
    "sessions": schemas.SESSIONS,
    "page_views": schemas.PAGE_VIEWS,
    "errors": schemas.ERRORS,
}


def check(source_table: str, raw: DataFrame) -> DataFrame:
    """Conformed rows of a raw delivery with their quarantine reason."""
    if source_table == "event_payloads":
        return check_payload_events(raw)
    return conform(raw, SPEC_OF[TARGET_OF[source_table]])


def rejects(source_table: str, raw: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Quarantine rows of a raw delivery.

    Collector bodies are parsed before any reason is known, so their rejects
    come from the parsed records; other deliveries are filtered on their raw
    columns first, so the scan skips row groups that cannot hold a reject.
    """
    if source_table == "event_payloads":
        return rejected(checked if checked is not None else check(source_table, raw), source_table)
    return rejects_of(raw, SPEC_OF[TARGET_OF[source_table]], source_table)


ROLLUP_BUILDERS = {"dau_agg": dau_states, "event_daily_agg": event_states, "user_activity": activity_states}


def run_writes(writes: list) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each write is its own job and commit; running them side by side lets
    small batches share the executors instead of waiting on each other's
    fixed costs. Every write is attempted; the first failure is raised.
    """
    if len(writes) == 1:
        writes[0]()
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def rollup_writes(store: Store, events: DataFrame, batch_id: str, tables=schemas.ROLLUPS) -> list:
    return [lambda t=t: store.write(t, ROLLUP_BUILDERS[t](events), batch_id) for t in tables]


def store_rollups(store: Store, events: DataFrame, batch_id: str, tables=schemas.ROLLUPS) -> None:
    """Add the partial states of a batch of events to the rollups."""
    run_writes(rollup_writes(store, events, batch_id, tables))


def store_checked(
    store: Store,
    source_table: str,
    checked: DataFrame,
    batch_id: str,
    with_rollups: bool = True,
    rejects_df: DataFrame | None = None,
    target: str | None = None,
) -> None:
    """Write the accepted rows, their rollups (events) and the rejects
    (``rejects_df``, or the rejected rows of ``checked``)."""
    target = target or TARGET_OF[source_table]
    spec = SPEC_OF[target]
    store.refuse_folded([target, *(store.rollups if target == "events" and with_rollups else ())], batch_id)
    rows = accepted(checked, spec, keep_flags=True)
    table_rows = rows.drop("arrived_late") if "arrived_late" in rows.columns else rows
    writes = [
        lambda: store.write(target, table_rows, batch_id),
        lambda: store.write("quarantine", rejects_df if rejects_df is not None else rejected(checked, source_table), batch_id),
    ]
    if target == "events" and with_rollups:
        writes += rollup_writes(store, rows, batch_id, store.rollups)
    run_writes(writes)


def ingest(store: Store, source_table: str, raw: DataFrame, batch_id: str, with_rollups: bool = True) -> None:
    """Ingest one delivery of ``source_table`` as batch ``batch_id``.

    Collector bodies are parsed once and kept (memory, then disk) across the
    writes that use them; other deliveries are plain Parquet scans that are
    cheaper to read again than to cache.
    """
    checked = check(source_table, raw)
    if source_table == "event_payloads":
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_checked(store, source_table, checked, batch_id, with_rollups, rejects(source_table, raw, checked))
    finally:
        if source_table == "event_payloads":
            checked.unpersist()


def checked_records(payloads: DataFrame) -> dict[str, DataFrame]:
    """The records of bodies of JSON lines by the table they are for, each with its quarantine reason.

    Bodies for an unknown table are checked, and so rejected, with those of the events.
    """
    found = {}
    for target, spec in SPEC_OF.items():
        own = F.col("target_table") == target
        if target == "events":
            own = F.coalesce(~F.col("target_table").isin(*(t for t in SPEC_OF if t != target)), F.lit(True))
        found[target] = check_records(payloads.where(own), spec)
    return found


def ingest_records(store: Store, payloads: DataFrame, batch_id: str) -> dict[str, DataFrame]:
    """Ingest bodies of JSON lines posted to any of the four tables as one batch of each.

    Returns each table's checked records. They are written once, so that ids
    given to records without one are the same in every table and in the result.
    """
    checked = checked_records(payloads)
    for target, rows in checked.items():
        path = f"{store.root}/_parsed/{batch_id}-{target}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        checked[target] = store.spark.read.schema(rows.schema).parquet(path)
        store_checked(store, "record_payloads", checked[target], f"{batch_id}-{target}", target=target)
    return checked


@dataclass
class LoadResult:
    source_table: str
    target_table: str
    batch_id: str
    error: str | None = None


def load_all(store: Store, raw: dict[str, DataFrame], run_id: str) -> list[LoadResult]:
    """Ingest every raw delivery of one run; each table is its own commit.

    A failing table does not stop the others: their output stays committed
    and the failure is reported (and raised once all tables were tried).
    """
    results = []
    for source in schemas.RAW_TABLES:
        if source not in raw:
            continue
        batch_id = f"{run_id}-{source}"
        res = LoadResult(source, TARGET_OF[source], batch_id)
        try:
            ingest(store, source, raw[source], batch_id)
        except Exception as exc:
            res.error = f"{type(exc).__name__}: {exc}"
        results.append(res)
    failed = [r for r in results if r.error]
    if failed:
        raise RuntimeError("load failed for " + ", ".join(f"{r.source_table} ({r.error})" for r in failed))
    return results


def load_report(store: Store, raw: dict[str, DataFrame], results: list[LoadResult]) -> DataFrame:
    """Per raw table: records read, rows written and records quarantined.

    Built from the stored tables and the raw input by Spark; the pieces are
    long rows pivoted per table, so no join is needed.
    """
    parts = []
    for r in results:
        src = raw[r.source_table]
        read = payload_records(src) if r.source_table == "event_payloads" else src
        parts.append(read.agg(F.count(F.lit(1)).alias("n")).select(F.lit(r.source_table).alias("s"), F.lit("read").alias("m"), "n"))
        written = store.read(r.target_table, batch_id=r.batch_id)
        parts.append(written.agg(F.count(F.lit(1)).alias("n")).select(F.lit(r.source_table).alias("s"), F.lit("written").alias("m"), "n"))
        quarantined = store.read("quarantine").where((F.col("batch_id") == r.batch_id) & (F.col("source_table") == r.source_table))
        parts.append(quarantined.agg(F.count(F.lit(1)).alias("n")).select(F.lit(r.source_table).alias("s"), F.lit("quarantined").alias("m"), "n"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    target = F.create_map(*[x for k, v in TARGET_OF.items() for x in (F.lit(k), F.lit(v))])
    return long.groupBy(F.col("s").alias("source_table")).agg(
        F.sum(F.when(F.col("m") == "read", F.col("n"))).cast("long").alias("read_records"),
        F.sum(F.when(F.col("m") == "written", F.col("n"))).cast("long").alias("written_rows"),
        F.sum(F.when(F.col("m") == "quarantined", F.col("n"))).cast("long").alias("quarantined"),
    ).select("source_table", target[F.col("source_table")].alias("target_table"), "read_records", "written_rows", "quarantined")


def quarantined(raw: dict[str, DataFrame]) -> DataFrame:
    """Rejected records of every delivery, without storing anything."""
    out = None
    for source in schemas.RAW_TABLES:
        if source not in raw:
            continue
        rej = rejects(source, raw[source])
        out = rej if out is None else out.unionByName(rej)
    return out
