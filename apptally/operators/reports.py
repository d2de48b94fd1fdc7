"""Reports over conformed events, rollup states, page views and errors.

Every function maps DataFrames to a DataFrame and leaves planning to
Catalyst: filters and column choices reach the Parquet scan, aggregations
are partial on the map side before their one shuffle, and no Python runs
per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from apptally.functions.calendar import (
    month_start,
    utc_hour,
    utc_hour_start,
    week_start_sunday,
    weekday_monday_first,
    year_month,
)
from apptally.functions.rounding import percent_2dp
from apptally.functions.sketches import LG_NOM_ENTRIES, approx_distinct, merged_estimate

SESSION_START = "session_start"
PAGE_VIEW = "page_view"


# -- reports from the rollups -------------------------------------------------


def daily_active_users(dau_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Per date, app and platform: active users (merged states), session
    starts and events; newest day first."""
    return (
        dau_agg.groupBy("date", "app_id", "platform")
        .agg(
            merged_estimate("active_users", lg).alias("active_users"),
            F.sum("new_sessions").cast("long").alias("sessions"),
            F.sum("total_events").cast("long").alias("total_events"),
        )
        .orderBy(F.desc("date"), "app_id", "platform")
    )


def top_events(event_daily_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Per date, app and event name: events and unique users; no limit,
    largest count first."""
    return (
        event_daily_agg.groupBy("date", "app_id", "event_name")
        .agg(
            F.sum("event_count").cast("long").alias("event_count"),
            merged_estimate("unique_users", lg).alias("unique_users"),
        )
        .orderBy(F.desc("event_count"), F.desc("date"), "app_id", "event_name")
    )


def active_users_all_platforms(dau_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Per date and app over all platforms, merging the per-platform states:
    a user seen on two platforms counts once."""
    return dau_agg.groupBy("date", "app_id").agg(
        merged_estimate("active_users", lg).alias("active_users"),
        F.sum("total_events").cast("long").alias("total_events"),
    )


def weekly_active_users(dau_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Per app and week starting Sunday, merged from the daily states."""
    return dau_agg.groupBy(week_start_sunday("date").alias("week_start"), "app_id").agg(
        merged_estimate("active_users", lg).alias("active_users"),
        F.sum("total_events").cast("long").alias("total_events"),
    )


def monthly_active_users(dau_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Per app and calendar month, merged from the daily states."""
    return dau_agg.groupBy(month_start("date").alias("month"), "app_id").agg(
        merged_estimate("active_users", lg).alias("active_users"),
        F.sum("total_events").cast("long").alias("total_events"),
    )


def active_users_range(dau_agg: DataFrame, start: dt.date, end: dt.date, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Per app, distinct users and active days between two inclusive dates.
    The month bounds let a stored table prune the months out of range."""
    s_ym, e_ym = start.year * 100 + start.month, end.year * 100 + end.month
    rows = dau_agg
    if "ym" in rows.columns:
        rows = rows.where(F.col("ym").between(s_ym, e_ym))
    rows = rows.where(F.col("date").between(F.lit(start), F.lit(end)))
    return rows.groupBy("app_id").agg(
        merged_estimate("active_users", lg).alias("active_users"),
        F.count_distinct("date").alias("days_active"),
    )


def rollup_counts(event_daily_agg: DataFrame) -> DataFrame:
    """Per date, app and event name: events and late arrivals."""
    return event_daily_agg.groupBy("date", "app_id", "event_name").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        F.sum("late_events").cast("long").alias("late_events"),
    )


def dau_rollup_report(dau_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """The ``dau_agg`` rows as numbers: one row per key with the estimate."""
    return dau_agg.groupBy("date", "app_id", "platform").agg(
        merged_estimate("active_users", lg).alias("active_users"),
        F.sum("new_sessions").cast("long").alias("new_sessions"),
        F.sum("total_events").cast("long").alias("total_events"),
    )


def event_rollup_report(event_daily_agg: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    return event_daily_agg.groupBy("date", "app_id", "event_name").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        merged_estimate("unique_users", lg).alias("unique_users"),
    )


# -- reports from raw events --------------------------------------------------


def event_count(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("events"))


def acquisition(events: DataFrame, lg: int = LG_NOM_ENTRIES) -> DataFrame:
    """Session starts per date, app and campaign tags; newest day and
    largest channel first."""
    return (
        events.where(F.col("event_name") == SESSION_START)
        .groupBy("date", "app_id", "utm_source", "utm_medium", "utm_campaign")
        .agg(
            F.count(F.lit(1)).alias("events"),
            approx_distinct("session_id", lg).alias("sessions"),
            approx_distinct("user_id", lg).alias("users"),
        )
        .orderBy(F.desc("date"), F.desc("sessions"), "app_id", "utm_source", "utm_medium", "utm_campaign")
    )


def acquisition_exact(events: DataFrame) -> DataFrame:
    """Session starts per date, app and campaign tags with exact distinct
    sessions and users: the check for the sketch-based acquisition report."""
    return events.where(F.col("event_name") == SESSION_START).groupBy(
        "date", "app_id", "utm_source", "utm_medium", "utm_campaign"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def active_users_exact(events: DataFrame) -> DataFrame:
    """Exact distinct users and events per date, app and platform."""
    return events.groupBy("date", "app_id", "platform").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def first_seen(events: DataFrame) -> DataFrame:
    """Each identified user's first active date in each app."""
    return (
        events.where(F.col("user_id") != "")
        .groupBy("user_id", "app_id")
        .agg(F.min("date").alias("first_date"))
    )


def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user, app, date) with the events that day, identified users
    only. The map-side partial aggregate collapses a heavy user to one row
    per active day before anything is shuffled."""
    return (
        events.where(F.col("user_id") != "")
        .groupBy("user_id", "app_id", "date")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def user_activity_days(events: DataFrame) -> DataFrame:
    """Each identified user's active days per app with first date and offset.

    The first date is a window minimum over the user's day rows, not a join
    of per-user minimums back onto them: the events are scanned once, and a
    window partition holds one row per active day, so even the heaviest
    user's partition is bounded by the calendar.
    """
    days = user_days(events).withColumn(
        "first_date", F.min("date").over(Window.partitionBy("user_id", "app_id"))
    )
    return days.select(
        "user_id",
        "app_id",
        "date",
        "first_date",
        F.datediff("date", "first_date").cast("int").alias("day_offset"),
        "events",
    )


def retention_7d(events: DataFrame) -> DataFrame:
    """Seven-day retention per first-seen cohort and app.

    A user is retained when any of their days in the app falls 1 to 7 days
    after their first date. Events are first reduced to user-days; one
    aggregation per user then gathers the first date and the set of active
    days (bounded by the calendar), and a last one counts per cohort. This equals joining
    ``first_seen`` back to the events, without the join.
    """
    per_user = (
        user_days(events)
        .groupBy("user_id", "app_id")
        .agg(F.min("date").alias("first_date"), F.collect_set("date").alias("days"))
        .select(
            "app_id",
            "first_date",
            F.exists("days", lambda d: F.datediff(d, F.col("first_date")).between(1, 7)).alias("retained"),
        )
    )
    return (
        per_user.groupBy("first_date", "app_id")
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.count_if("retained").alias("retained_7d"))
        .select(
            "first_date",
            "app_id",
            "cohort_size",
            "retained_7d",
            percent_2dp(F.col("retained_7d"), F.col("cohort_size")).alias("retention_rate_7d"),
        )
        .orderBy(F.desc("first_date"), "app_id")
    )


def events_view(events: DataFrame) -> DataFrame:
    """Events with calendar columns for dashboards (the stored ``date`` is
    replaced by ``event_date``)."""
    base = [c for c in events.columns if c not in ("date", "ym", "batch_id")]
    return events.select(
        *base,
        F.col("date").alias("event_date"),
        utc_hour("event_time").alias("event_hour"),
        weekday_monday_first("date").alias("day_of_week"),
        week_start_sunday("date").alias("event_week"),
        month_start("date").alias("event_month"),
    )


def events_by_hour(events: DataFrame) -> DataFrame:
    return events.groupBy(
        F.col("date").alias("event_date"), utc_hour("event_time").alias("event_hour"), "app_id"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def events_by_weekday(events: DataFrame) -> DataFrame:
    return events.groupBy("app_id", "event_name", weekday_monday_first("date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("events")
    )


def sessions_from_events(events: DataFrame) -> DataFrame:
    """Per app and session: first and last event time, events, page views,
    whether a start was seen, and distinct users."""
    return events.groupBy("app_id", "session_id").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == PAGE_VIEW).alias("page_views"),
        F.bool_or(F.col("event_name") == SESSION_START).alias("has_start"),
        F.count_distinct("user_id").alias("users"),
    )


# -- pages and errors ---------------------------------------------------------


def page_paths(page_views: DataFrame) -> DataFrame:
    return page_views.select("view_id", "app_id", "url", "path")


def top_pages(page_views: DataFrame) -> DataFrame:
    return page_views.groupBy("date", "app_id", "path").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("session_id").alias("sessions"),
        F.avg("time_on_page_s").alias("avg_time_on_page_s"),
    )


def error_daily_counts(errors: DataFrame) -> DataFrame:
    return errors.groupBy("date", "app_id", "error_type", "severity").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("sessions"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("users"),
    )


def error_versions(errors: DataFrame) -> DataFrame:
    return errors.groupBy("app_id", "app_version", "platform").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("error_type").alias("error_types"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def error_issues(errors: DataFrame) -> DataFrame:
    """Errors whose messages differ only in numbers, as one issue; each app's issues ranked by users, then errors."""
    some = lambda c: F.count_distinct(F.when(F.col(c) != "", F.col(c)))
    issues = errors.groupBy("app_id", "error_type", F.regexp_replace("error_message", "[0-9]+", "#").alias("pattern")).agg(
        F.count(F.lit(1)).alias("errors"),
        some("user_id").alias("users"),
        some("session_id").alias("sessions"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
    place = F.rank().over(Window.partitionBy("app_id").orderBy(F.desc("users"), F.desc("errors")))
    return issues.withColumn("position", place.cast("long"))


# Thresholds of an error burst: at least this many errors in the hour, and
# this many standard deviations of a Poisson count above the usual rate.
BURST_MIN_ERRORS = 5
BURST_SIGMA = 3.0
# Days before an hour that give its usual rate.
BURST_DAYS = 28


def error_bursts(errors: DataFrame, min_errors: int = BURST_MIN_ERRORS, sigma: float = BURST_SIGMA) -> DataFrame:
    """Hours in which one app's errors of one type far exceed their usual rate.

    Errors are counted per app, error type and UTC hour. The usual rate of an
    hour is that type's count over the ``BURST_DAYS`` days before it, from its
    first error hour in them on (hours without errors count as zero). An hour
    is a burst when it holds at least ``min_errors`` errors and lies ``sigma``
    Poisson standard deviations (at least 1) above the usual rate. Where the
    days before hold no errors of the type the usual rate is 0, so a new type
    that starts with a burst is reported.

    The hourly counts are partial aggregates before their shuffle, so a hot
    app or type is reduced map-side. The per-type totals are a window over
    the hourly rows of one app and type, which the calendar bounds (one row
    per hour of the errors' one-year lifetime), not the error volume.
    """
    hourly = errors.groupBy("app_id", "error_type", utc_hour_start("occurred_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("sessions"),
    )
    number = F.unix_micros("hour") / F.lit(3_600_000_000)
    before = Window.partitionBy("app_id", "error_type").orderBy("_hour").rangeBetween(-24 * BURST_DAYS, -1)
    numbered = hourly.withColumn("_hour", number.cast("long"))
    usual = F.sum("errors").over(before).cast("double") / (F.col("_hour") - F.min("_hour").over(before))
    scored = numbered.withColumn("usual_per_hour", F.coalesce(usual, F.lit(0.0)))
    excess = (F.col("errors") - F.col("usual_per_hour")) / F.sqrt(F.greatest(F.col("usual_per_hour"), F.lit(1.0)))
    return (
        scored.withColumn("excess_sigma", excess)
        .where((F.col("errors") >= min_errors) & (F.col("excess_sigma") >= sigma))
        .select("app_id", "error_type", "hour", "errors", "sessions", "usual_per_hour", "excess_sigma")
    )


# A release with fewer affected sessions a day than this, in all, is left out,
# and one whose rate is this many times the previous release's has regressed.
RELEASE_MIN_SESSION_DAYS = 5
RELEASE_REGRESSION = 2.0


def error_release_regressions(
    errors: DataFrame, min_session_days: int = RELEASE_MIN_SESSION_DAYS, times: float = RELEASE_REGRESSION
) -> DataFrame:
    """Per app and error type, the first release whose errors per affected
    session and day reach ``times`` those of the release before it.

    Releases are whole numbers joined by dots and compare number by number;
    other versions (test builds, release candidates) are left out.
    """
    released = errors.where((F.col("session_id") != "") & F.col("app_version").rlike(r"\A(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*))*\z"))
    per_session = released.groupBy("app_id", "error_type", "app_version", "session_id", "date").agg(F.count(F.lit(1)).alias("errors"))
    releases = per_session.groupBy("app_id", "error_type", "app_version").agg(
        F.count(F.lit(1)).alias("session_days"), (F.sum("errors") / F.count(F.lit(1))).alias("rate")
    )
    # Without leading zeros the longer number is the greater one, whatever its size.
    number = F.transform(F.split("app_version", r"\."), lambda part: F.struct(F.length(part), part))
    in_order = Window.partitionBy("app_id", "error_type").orderBy("number")
    compared = releases.where(F.col("session_days") >= min_session_days).withColumn("number", number).withColumns(
        {"previous_version": F.lag("app_version").over(in_order), "previous_rate": F.lag("rate").over(in_order)}
    )
    columns = ("app_version", "previous_version", "rate", "previous_rate", "session_days")
    worse = compared.where(F.col("rate") >= times * F.col("previous_rate"))
    first = worse.groupBy("app_id", "error_type").agg(F.min_by(F.struct(*columns), "number").alias("first"))
    return first.select("app_id", "error_type", "first.*")


# -- sessions -----------------------------------------------------------------


def session_daily_summary(latest: DataFrame) -> DataFrame:
    return latest.groupBy("date", "app_id", "platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("ended_at").isNull()).alias("open_sessions"),
        F.sum("is_bounce").cast("long").alias("bounces"),
        F.sum("converted").cast("long").alias("conversions"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.sum("page_view_count").cast("long").alias("page_views"),
    )


def conversion_by_campaign(latest: DataFrame) -> DataFrame:
    return (
        latest.groupBy("app_id", "utm_source", "utm_medium", "utm_campaign")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("is_bounce").cast("long").alias("bounces"),
            F.sum("converted").cast("long").alias("conversions"),
        )
        .withColumn("conversion_rate", percent_2dp(F.col("conversions"), F.col("sessions")))
    )

