"""Data-quality reports: retried deliveries, late arrivals, rejects, and
agreement between stored rollups and raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally import schemas
from apptally.functions.calendar import utc_date, year_month
from apptally.operators.conform import accepted, conform

_MICROS_PER_SECOND = 1_000_000


def duplicate_events_report(delivered: DataFrame) -> DataFrame:
    """Per UTC event date and app: rows, rows with an id, distinct ids, ids
    on several rows, extra copies of ids, and exact copies of whole rows.

    Three aggregations, each partial on the map side: whole rows, then ids,
    then (date, app). Nothing is removed from the store.
    """
    input_cols = [c for c in delivered.columns]
    rows = delivered.where(F.col("event_time").isNotNull()).select(
        *[F.col(c) for c in input_cols],
        utc_date("event_time").alias("_date"),
        F.coalesce(F.col("app_id"), F.lit("")).alias("_app"),
    )
    whole = rows.groupBy("_date", "_app", "event_id", row_digest(input_cols).alias("_digest")).agg(F.count(F.lit(1)).alias("copies"))
    by_id = whole.groupBy("_date", "_app", "event_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    has_id = F.col("event_id").isNotNull()
    out = by_id.groupBy(F.col("_date").alias("date"), F.col("_app").alias("app_id")).agg(
        F.sum("rows").cast("long").alias("events"),
        F.coalesce(F.sum(F.when(has_id, F.col("rows"))), F.lit(0)).cast("long").alias("with_id"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_copies"),
    )
    return out.select(
        "date",
        "app_id",
        "events",
        "with_id",
        "distinct_ids",
        "repeated_ids",
        (F.col("with_id") - F.col("distinct_ids")).alias("extra_copies"),
        "exact_copies",
    )


def late_event_profile(delivered: DataFrame) -> DataFrame:
    """Per date and app, over delivered rows that carried ``received_at``:
    rows, rows received after their UTC event date ended, and the largest
    delay in whole seconds (rounded down, negative for a fast client clock)."""
    given = delivered.where(F.col("received_at").isNotNull())
    kept = accepted(conform(given, schemas.EVENTS), schemas.EVENTS, keep_flags=True)
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(_MICROS_PER_SECOND))
    return kept.groupBy("date", "app_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("arrived_late").alias("late_events"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Rejected records per source table and reason."""
    return quarantined.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def quarantine_samples(quarantined: DataFrame) -> DataFrame:
    """Per source table and reason: rejected records and one example.

    The example is the least record in string order, one without text last, with its payload id,
    so the same delivery gives the same example at any partitioning and on
    any retry. Both aggregates are partial on the map side, so a reason
    holding most of the rejects is reduced per task before the shuffle.
    """
    sample = F.min(F.struct(F.col("record").isNull().alias("_none"), F.col("record"), F.col("payload_id"))).alias("_sample")
    return quarantined.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rejected"), sample).select(
        "source_table",
        "reason",
        "rejected",
        F.col("_sample.record").alias("sample_record"),
        F.col("_sample.payload_id").alias("sample_payload_id"),
    )


def rollup_audit(events: DataFrame, dau_agg: DataFrame) -> DataFrame:
    """Per date and app present in either: raw and rolled-up event and
    session-start counts, and whether both pairs agree."""
    raw = events.groupBy("date", "app_id").agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.count_if(F.col("event_name") == "session_start").alias("raw_starts"),
    )
    rolled = dau_agg.groupBy("date", "app_id").agg(
        F.sum("total_events").cast("long").alias("rollup_events"),
        F.sum("new_sessions").cast("long").alias("rollup_starts"),
    )
    both = raw.join(rolled, ["date", "app_id"], "full_outer")
    return both.select(
        "date",
        "app_id",
        _zero_if_null("raw_events").alias("raw_events"),
        _zero_if_null("rollup_events").alias("rollup_events"),
        _zero_if_null("raw_starts").alias("raw_starts"),
        _zero_if_null("rollup_starts").alias("rollup_starts"),
        ((_zero_if_null("raw_events") == _zero_if_null("rollup_events")) & (_zero_if_null("raw_starts") == _zero_if_null("rollup_starts"))).alias("matches"),
    )


def compaction_summary(
    table: str,
    rows_before: DataFrame,
    rows_after: DataFrame,
    values_before: DataFrame,
    values_after: DataFrame,
) -> DataFrame:
    """Per month of a rollup table: partial rows before and after a
    compaction, and whether every report value stayed the same.

    ``rows_*`` hold (ym, rows); ``values_*`` hold one report row per key
    with its date. A key's values match when the same whole row occurs
    once on each side. The three measures are long rows pivoted per month,
    so no join is needed.
    """
    values = list(values_before.columns)
    tagged = values_before.select(*values, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        values_after.select(*values, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    grouped = tagged.groupBy(*values).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    differ = grouped.select(year_month("date").alias("ym"), F.lit("differ").alias("m"), (F.col("_b") != F.col("_a")).cast("long").alias("n"))
    long = (
        rows_before.select("ym", F.lit("before").alias("m"), F.col("rows").alias("n"))
        .unionByName(rows_after.select("ym", F.lit("after").alias("m"), F.col("rows").alias("n")))
        .unionByName(differ)
    )
    return long.groupBy("ym").agg(
        _measure("before").alias("rows_before"),
        _measure("after").alias("rows_after"),
        (_measure("differ") == 0).alias("same_values"),
    ).select(F.lit(table).alias("table_name"), "ym", "rows_before", "rows_after", "same_values")


def row_digest(columns: list[str]):
    """A hash of whole rows. Nulls count as flags of their own, so NULL and '' differ and columns cannot trade places."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def _measure(m: str):
    return F.coalesce(F.sum(F.when(F.col("m") == m, F.col("n"))), F.lit(0)).cast("long")


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def multiset_compare(left: DataFrame, right: DataFrame, name: str, left_label: str, right_label: str) -> DataFrame:
    """One row: row counts of both sides and whether they hold the same rows
    as multisets.

    The digests of each side's rows are added up in the tasks that read them,
    and the sums compared, so no row is shuffled. Each digest is added in three
    parts of 21 bits, whose sums hold trillions of rows.
    """
    digest = row_digest(left.columns).alias("_digest")
    tagged = left.select(digest, F.lit(1).alias("_side")).unionByName(right.select(digest, F.lit(-1).alias("_side")))
    parts = [F.shiftright("_digest", bits).bitwiseAND(F.lit(2**21 - 1)) for bits in (0, 21, 42)]
    same = F.sum("_side") == 0
    for part in parts:
        same = same & (F.sum(F.col("_side") * part) == 0)
    summary = tagged.agg(
        F.count_if(F.col("_side") == 1).alias(left_label),
        F.count_if(F.col("_side") == -1).alias(right_label),
        F.coalesce(same, F.lit(True)).alias("same"),
    )
    return summary.select(F.lit(name).alias("table_name"), left_label, right_label, "same")
