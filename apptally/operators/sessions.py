"""Latest version of each session.

A session is reported several times while it is open and when it closes.
Per month (``ym``), app and session the version with the greatest
``ended_at`` wins, an open version (NULL ``ended_at``) loses to any closed
one, and among equal end times the latest arrival (greatest ``seq``, then
``arrival`` where versions have it) wins.

The winner is chosen with ``max_by`` in a grouped aggregation rather than a
ranking window: the aggregation is partial on the map side, so a key with
millions of versions is reduced to one row per task before the shuffle
instead of being sorted whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptally import schemas
from apptally.functions.calendar import year_month

KEY = ("ym", "app_id", "session_id")
OUTPUT = tuple(schemas.SESSIONS.names) + ("ym",)


def version_order(versions: DataFrame) -> Column:
    """The ordering of versions: closed beats open, later end, later arrival."""
    return F.struct(
        F.col("ended_at").isNotNull().alias("closed"),
        F.col("ended_at").alias("ended_at"),
        F.col("seq").alias("seq"),
        *(["arrival"] if "arrival" in versions.columns else []),
    )


def with_month(versions: DataFrame) -> DataFrame:
    if "ym" in versions.columns:
        return versions
    return versions.withColumn("ym", year_month("date"))


def latest_sessions(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One whole row per (ym, app_id, session_id): the winning version, with its columns in ``keep``."""
    v = with_month(versions)
    columns = [*OUTPUT, *keep]
    payload = [c for c in columns if c not in KEY]
    picked = v.groupBy(*KEY).agg(F.max_by(F.struct(*payload), version_order(v)).alias("w"))
    return picked.select(*[F.col(f"w.{c}").alias(c) if c not in KEY else F.col(c) for c in columns])


def superseded_months(versions: DataFrame) -> DataFrame:
    """Months that hold more than one version of some session."""
    v = with_month(versions)
    return (
        v.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("ym")
        .distinct()
    )


# A session's events come within so long after its start; later ones reuse its id or come from a wrong clock.
LONGEST_SESSION_S = 24 * 3600


def closing_versions(latest: DataFrame, events: DataFrame) -> DataFrame:
    """Closed versions of the sessions whose latest version is open, from their events.

    They end with their last event, or as they start if they have none. Events are
    joined as they are, so adaptive execution can split a session id with very many.
    """
    open_ones = latest.where(F.col("ended_at").isNull())
    own = events.select("app_id", "session_id", "event_time", (F.col("event_name") == "page_view").alias("is_view"))
    key = open_ones.select(*KEY, "started_at").join(own, ["app_id", "session_id"])
    after = F.unix_millis("event_time") - F.unix_millis("started_at")
    counted = key.where(after.between(0, LONGEST_SESSION_S * 1000)).groupBy(*KEY).agg(
        F.max("event_time").alias("last_at"), F.count(F.lit(1)).alias("n_events"), F.count_if("is_view").alias("n_views"))
    closed = open_ones.join(counted, list(KEY), "left").withColumns({
        "ended_at": F.coalesce("last_at", "started_at"),
        "event_count": F.coalesce("n_events", F.lit(0)),
        "page_view_count": F.coalesce("n_views", F.lit(0)),
    })
    seconds = F.floor((F.unix_millis("ended_at") - F.unix_millis("started_at")) / 1000)
    return closed.withColumn("duration_seconds", seconds.cast("long")).select(*latest.columns)
