"""Daily partial aggregates (rollups) and their merge.

``dau_agg`` holds, per date, app and platform, a distinct-user state and two
counters; ``event_daily_agg`` holds, per date, app and event name, a counter,
a distinct-user state and a late-arrival counter. A batch of events adds
partial rows; any number of partial rows of a key merge into one without
changing a report. Aggregation is partial on the map side (one row per key
per task before the shuffle), so a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally import schemas
from apptally.functions.calendar import month_start, utc_date
from apptally.functions.sketches import LG_NOM_ENTRIES, merge_states, sketch_ids


def _late_flag(events: DataFrame):
    if "arrived_late" in events.columns:
        return F.coalesce(F.col("arrived_late"), F.lit(False))
    return utc_date("received_at") > F.col("date")


def dau_states(events: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Partial rows of ``dau_agg`` for a batch of conformed events."""
    return events.groupBy("date", "app_id", "platform").agg(
        sketch_ids("user_id", lg).alias("active_users"),
        F.count_if(F.col("event_name") == "session_start").alias("new_sessions"),
        F.count(F.lit(1)).alias("total_events"),
    )


def event_states(events: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Partial rows of ``event_daily_agg`` for a batch of conformed events."""
    return events.groupBy("date", "app_id", "event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        sketch_ids("user_id", lg).alias("unique_users"),
        F.count_if(_late_flag(events)).alias("late_events"),
    )


def activity_states(events: DataFrame) -> DataFrame:
    """Partial rows of ``user_activity`` for a batch of conformed events: active days as bits, identified users only."""
    day = F.expr("shiftleft(1, day(date) - 1)")
    return events.where(F.col("user_id") != "").groupBy(month_start("date").alias("date"), "app_id", "user_id").agg(F.bit_or(day).alias("days"))


def merge_partials(states: DataFrame, table: str, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Fold partial rows into one row per key; the result is still mergeable."""
    spec = schemas.STORED[table]
    keys = list(spec.extra["keys"])
    aggs = [merge_states(s, lg).alias(s) for s in spec.extra.get("sketches", ())]
    aggs += [F.sum(c).cast("long").alias(c) for c in spec.extra.get("sums", ())]
    aggs += [F.bit_or(c).alias(c) for c in spec.extra.get("bits", ())]
    return states.groupBy(*keys).agg(*aggs).select(*spec.names)
