"""Reports that follow a user or a session through time.

Each needs, for a row, the nearest earlier or later row of the same user or
session. One user may hold a large part of all rows, so rows are compared
within one hour at a time, and what an hour hands on to the others comes from a
table with one row per key and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptally.functions.calendar import utc_date, utc_hour_start, year_month
from apptally.operators.reports import PAGE_VIEW, SESSION_START

ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
#: A purchase is credited to a campaign that brought its buyer in at most so many days before.
ATTRIBUTION_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000
_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def with_nearest(rows: DataFrame, keys: list[str], time: str, value: Column, later: bool = False) -> DataFrame:
    """Add `nearest`: (distance, value) of the latest non-null value at or before each row's time.

    With `later`, it is the earliest one at or after it. Distance is the
    value's place in time, negated when looking back; at equal times the least
    value wins. Null where the key has no such value.
    """
    sign = 1 if later else -1
    fact = F.when(F.col("_value").isNotNull(), F.struct((F.unix_micros(time) * sign).alias("distance"), F.col("_value").alias("value")))
    placed = rows.withColumns({"_value": value, "_hour": F.unix_micros(utc_hour_start(time)) * -sign, "_order": F.unix_micros(time) * -sign})
    so_far = Window.partitionBy(*keys, "_hour").orderBy("_order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hours_before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = placed.groupBy(*keys, "_hour").agg(F.min(fact).alias("_fact"))
    handed_on = hourly.select(*keys, "_hour", F.min("_fact").over(hours_before).alias("_before")).where("_before is not null")
    found = placed.withColumn("_here", F.min(fact).over(so_far)).join(handed_on, [*keys, "_hour"], "left")
    return found.select(*rows.columns, F.coalesce("_here", "_before").alias("nearest"))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per app and day of a user's first page view: viewers, those who then added to the cart, and those who then bought."""
    named = events.where((F.col("user_id") != "") & F.col("event_name").isin(PAGE_VIEW, ADD_TO_CART, PURCHASE))
    viewed = F.when(F.col("event_name") == PAGE_VIEW, F.lit(True))
    steps = with_nearest(named.select("app_id", "user_id", "event_name", "event_time"), ["app_id", "user_id"], "event_time", viewed)
    per_user = steps.groupBy("app_id", "user_id").agg(
        F.min(F.when(F.col("event_name") == PAGE_VIEW, F.col("event_time"))).alias("viewed_at"),
        F.min(F.when((F.col("event_name") == ADD_TO_CART) & F.col("nearest").isNotNull(), F.col("event_time"))).alias("added_at"),
        F.max(F.when(F.col("event_name") == PURCHASE, F.col("event_time"))).alias("last_bought_at"),
    )
    return per_user.where("viewed_at is not null").groupBy(utc_date("viewed_at").alias("date"), "app_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("added_at").alias("added"),
        F.count_if(F.col("last_bought_at") >= F.col("added_at")).alias("bought"),
    )


def purchase_attribution(events: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Purchases, buyers and revenue per campaign that last brought the buyer in; without one the tags are empty."""
    touch = (F.col("event_name") == SESSION_START) & (F.col("utm_source") != "")
    kept = events.where((F.col("user_id") != "") & (touch | (F.col("event_name") == PURCHASE)))
    kept = kept.select("app_id", "user_id", "event_name", "event_time", "event_value", *_TAGS)
    credited = with_nearest(kept, ["app_id", "user_id"], "event_time", F.when(touch, F.struct(*_TAGS))).where(F.col("event_name") == PURCHASE)
    recent = F.unix_micros("event_time") + F.col("nearest.distance") <= days * _MICROS_PER_DAY
    tags = [F.when(recent, F.col(f"nearest.value.{t}")).otherwise("").alias(t) for t in _TAGS]
    # One row per buyer first, so that a campaign with most purchases is reduced before it meets in one task.
    buyers = credited.select("app_id", "user_id", "event_value", *tags).groupBy("app_id", *_TAGS, "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.coalesce("event_value", F.lit(0.0))).alias("revenue"))
    return buyers.groupBy("app_id", *_TAGS).agg(
        F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))


def resolved_visitors(events: DataFrame) -> DataFrame:
    """Visitors per day and app, where anonymous events belong to the user who next signs in with the same anonymous id."""
    ids = events.select("date", "app_id", "anonymous_id", "user_id", "event_time")
    known = F.when(F.col("user_id") != "", F.col("user_id"))
    linked = with_nearest(ids.where("anonymous_id != ''"), ["app_id", "anonymous_id"], "event_time", known, later=True)
    owned = linked.select("date", "app_id", "anonymous_id", "user_id", F.coalesce(known, F.col("nearest.value")).alias("owner"))
    alone = ids.where("anonymous_id = ''").select("date", "app_id", "anonymous_id", "user_id", known.alias("owner"))
    anonymous = F.when((F.col("anonymous_id") != "") & F.col("owner").isNull(), F.col("anonymous_id")).alias("anonymous")
    per_visitor = owned.unionByName(alone).groupBy("date", "app_id", "owner", anonymous).agg(
        F.count_if((F.col("user_id") == "") & F.col("owner").isNotNull()).alias("resolved"),
        F.count_if((F.col("user_id") == "") & F.col("owner").isNull()).alias("unresolved"),
    )
    return per_visitor.groupBy("date", "app_id").agg(
        F.count(F.coalesce("owner", "anonymous")).alias("visitors"),
        F.sum("resolved").alias("resolved_events"),
        F.sum("unresolved").alias("unresolved_events"),
    )


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Moves from one page path to the next within a session, per day and app; a repeated view counts once."""
    session = ["app_id", "session_id", "month"]
    views = page_views.where("session_id != ''").select("app_id", "session_id", year_month("date").alias("month"), "viewed_at", "path").distinct()
    views = views.withColumn("hour", utc_hour_start("viewed_at"))
    first = views.groupBy(*session, "hour").agg(F.min(F.struct("viewed_at", "path")).alias("first"))
    after = first.select(*session, "hour", F.lead("first.path").over(Window.partitionBy(*session).orderBy("hour")).alias("after"))
    here = F.lead("path").over(Window.partitionBy(*session, "hour").orderBy("viewed_at", "path"))
    moves = views.withColumn("here", here).join(after, [*session, "hour"]).withColumn("to_path", F.coalesce("here", "after"))
    return moves.where("to_path is not null").groupBy(utc_date("viewed_at").alias("date"), "app_id", F.col("path").alias("from_path"), "to_path").agg(
        F.count(F.lit(1)).alias("transitions"))
